-- uses: row_uptime_readings
WITH daily AS (
    SELECT period_name, id_zona, list(failures ORDER BY report_date) AS counts
    FROM (
        SELECT period_name, id_zona, report_date, count(*) AS failures
        FROM row_uptime_readings
        WHERE is_current AND downtime > 0
        GROUP BY ALL
    )
    GROUP BY ALL
), totals AS (
    SELECT period_name, id_zona, count(*) FILTER (downtime > 0) AS outages, sum(downtime)::BIGINT AS downtime_min,
        count(DISTINCT id_display) AS displays
    FROM row_uptime_readings
    WHERE is_current
    GROUP BY ALL
)
SELECT period_name, id_zona, outages, downtime_min,
    CASE WHEN outages >= 5 THEN 'alto' WHEN outages >= 3 THEN 'medio' ELSE 'baixo' END AS risk, displays,
    round_even(1e4 * displays / (SELECT count(DISTINCT id_display) FROM minute_readings), 0) / 100 AS fleet_share,
    [counts[-1] + k * (counts[-1] - counts[-2]) FOR k IN [1, 2, 3, 4] IF len(counts) > 1] AS projection
FROM totals LEFT JOIN daily USING (period_name, id_zona)
