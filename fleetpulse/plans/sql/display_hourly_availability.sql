-- uses: daily_gaps
SELECT id_empresa, id_zona, id_display, hour_start, readings,
    if(readings = 1, 100, round_even(1e4 * (span - lost) / nullif(span, 0), 0) / 100) AS uptime
FROM (
    SELECT id_empresa, id_zona, id_display, date_trunc('hour', minute_ts) AS hour_start, count(*) AS readings,
        date_diff('minute', min(minute_ts), max(minute_ts)) AS span, sum(offline) AS lost
    FROM daily_gaps
    WHERE day_readings > 1
    GROUP BY ALL
)
