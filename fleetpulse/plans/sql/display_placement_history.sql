-- uses: minute_readings
WITH moves AS (
    SELECT *, [id_empresa, id_zona] IS DISTINCT FROM lag([id_empresa, id_zona]) OVER history AS moved,
        lead(minute_ts) OVER history AS next_minute
    FROM minute_readings
    WINDOW history AS (PARTITION BY id_display ORDER BY minute_ts)
)
SELECT id_display, placement_no, id_empresa, id_zona, min(minute_ts) AS valid_from,
    last(next_minute ORDER BY minute_ts) AS valid_to, max(minute_ts) AS last_minute, count(*) AS readings
FROM (SELECT *, (count(*) FILTER (moved) OVER (PARTITION BY id_display ORDER BY minute_ts))::INT AS placement_no FROM moves)
GROUP BY ALL
