-- uses: accepted_telemetry
WITH loads AS (
    SELECT * FROM (
        SELECT seq, id_empresa, id_zona, id_display, minute_ts, report_date,
            unnest(if(received_at::DATE > report_date, ['after'], ['before', 'after'])) AS stage
        FROM accepted_telemetry
        WHERE id_zona IS NOT NULL AND id_display IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY stage, id_display, minute_ts ORDER BY seq) = 1
), gaps AS (
    SELECT *, date_diff('minute',
        lag(minute_ts) OVER (PARTITION BY stage, id_empresa, id_zona, id_display ORDER BY minute_ts), minute_ts) AS gap
    FROM loads
)
SELECT id_empresa, report_date, count(*) FILTER (stage = 'before') AS readings_before,
    count(*) FILTER (stage = 'after') AS readings_after,
    sum(if(stage = 'before' AND gap > 2, gap - 1, 0))::BIGINT AS downtime_before_min,
    sum(if(stage = 'after' AND gap > 2, gap - 1, 0))::BIGINT AS downtime_after_min,
    readings_before <> readings_after OR downtime_before_min <> downtime_after_min AS restated
FROM gaps
GROUP BY id_empresa, report_date
