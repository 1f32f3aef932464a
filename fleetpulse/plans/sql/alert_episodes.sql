-- uses: metric_values
SELECT id_display, metric, min(minute_ts) AS started_at,
    first(id_empresa ORDER BY minute_ts) AS id_empresa, first(id_zona ORDER BY minute_ts) AS id_zona,
    max(minute_ts) AS last_minute, last(next_minute ORDER BY minute_ts) AS cleared_at,
    count(*) AS readings, max(metric_value) AS peak
FROM (
    SELECT *, count(*) FILTER (NOT above) OVER history AS calm_so_far, lead(minute_ts) OVER history AS next_minute
    FROM metric_values
    WINDOW history AS (PARTITION BY id_display, metric ORDER BY minute_ts)
)
WHERE above
GROUP BY id_display, metric, calm_so_far
