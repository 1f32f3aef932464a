-- uses: accepted_telemetry, trusted_processes
WITH beats AS (
    SELECT id_empresa, id_zona, id_display, minute_ts, count(*) FILTER (is_telemetry) AS machine_rows,
        count(*) FILTER (NOT is_telemetry) AS list_rows,
        date_diff('minute', lag(minute_ts) OVER (PARTITION BY id_empresa, id_zona, id_display ORDER BY minute_ts), minute_ts)
            AS gap
    FROM (
        SELECT id_empresa, id_zona, id_display, minute_ts, true AS is_telemetry FROM accepted_telemetry
        UNION ALL SELECT id_empresa, id_zona, id_display, minute_ts, false FROM trusted_processes
    )
    WHERE id_zona IS NOT NULL AND id_display IS NOT NULL
    GROUP BY id_empresa, id_zona, id_display, minute_ts
)
SELECT id_empresa, id_zona, id_display, sum(machine_rows)::BIGINT AS telemetry_rows, sum(list_rows)::BIGINT AS process_rows,
    count(*) AS heartbeats, count(*) FILTER (machine_rows = 0) AS process_only, min(minute_ts) AS first_minute,
    max(minute_ts) AS last_minute, sum(if(gap > 2, gap - 1, 0))::BIGINT AS downtime_min
FROM beats
GROUP BY ALL
