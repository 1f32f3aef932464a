-- uses: series_gaps
SELECT id_empresa, id_zona, id_display, min(minute_ts) AS started_at, max(minute_ts) AS last_minute,
    count(*) AS readings, date_diff('minute', min(minute_ts), max(minute_ts)) + 1 AS online_min
FROM (
    SELECT *, sum(downtime) OVER (PARTITION BY id_empresa, id_zona, id_display ORDER BY minute_ts) AS lost_so_far
    FROM series_gaps
)
GROUP BY id_empresa, id_zona, id_display, lost_so_far
