-- The process rows that have a valid capture time.
SELECT * REPLACE (if(isfinite(uso_cpu), uso_cpu, NULL) AS uso_cpu),
    date_trunc('minute', captured_at) AS minute_ts,
    captured_at::DATE AS report_date,
    round_even(memoria * 100 / 2 ** 20, 0) / 100 AS memoria_mb
FROM (SELECT *, try_strptime(data_hora, '%d-%m-%Y %H:%M:%S') AS captured_at FROM raw_processes)
WHERE strftime(captured_at, '%d-%m-%Y %H:%M:%S') = data_hora
