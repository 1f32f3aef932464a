-- uses: timed_telemetry
WITH formats(time_format, pattern) AS (
    VALUES ('dd-MM-yyyy HH:mm', 1), ('dd/MM/yyyy HH:mm:ss', 2), ('dd/MM/yyyy HH:mm', 3), ('yyyy-MM-dd HH:mm:ss', 4)
), strays AS (
    SELECT DISTINCT seq, id_display, data_hora,
        try_strptime(data_hora, ['%d-%m-%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS guess
    FROM timed_telemetry
    WHERE captured_at IS NULL
), recovered AS (
    SELECT seq, id_display, data_hora, time_format, if(pattern IS NULL, NULL, date_trunc('minute', guess)) AS minute_ts
    FROM strays
    LEFT JOIN formats ON pattern = list_position([
        strftime(guess, '%d-%m-%Y %H:%M'), strftime(guess, '%d/%m/%Y %H:%M:%S'),
        strftime(guess, '%d/%m/%Y %H:%M'), strftime(guess, '%Y-%m-%d %H:%M:%S')
    ], coalesce(data_hora, ''))
)
SELECT *, minute_ts IS NOT NULL AND id_display IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM timed_telemetry AS known
        WHERE known.id_display = recovered.id_display AND known.minute_ts = recovered.minute_ts
    ) AS fills_gap
FROM recovered
