-- uses: series_gaps
WITH totals AS (
    SELECT id_empresa, id_zona, id_display, count(*) AS seen, count(*) FILTER (downtime > 0) AS failures,
        sum(downtime) AS lost, date_diff('minute', min(minute_ts), max(minute_ts)) + 1 AS observed
    FROM series_gaps
    GROUP BY ALL
)
SELECT CASE WHEN id_empresa IS NULL THEN 'fleet' WHEN id_zona IS NULL THEN 'company'
        WHEN id_display IS NULL THEN 'zone' ELSE 'display' END AS grain,
    id_empresa, id_zona, id_display, count(DISTINCT id_display) AS displays, sum(seen)::BIGINT AS readings,
    sum(failures)::BIGINT AS outages, sum(lost)::BIGINT AS downtime_min, sum(observed)::BIGINT AS observed_min,
    100 * (1 - sum(lost) / sum(observed)) AS availability
FROM totals
GROUP BY ROLLUP (id_empresa, id_zona, id_display)
HAVING count(*) > 0
