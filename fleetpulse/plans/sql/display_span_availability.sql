-- uses: daily_gaps
SELECT id_empresa, id_zona, id_display, report_date, count(*) AS readings,
    date_diff('minute', min(minute_ts), max(minute_ts)) AS span_min, sum(offline) AS offline_min,
    if(readings = 1, 100, round_even(1e4 * (span_min - offline_min) / nullif(span_min, 0), 0) / 100) AS uptime
FROM daily_gaps
GROUP BY id_empresa, id_zona, id_display, report_date
