-- uses: row_uptime_readings
WITH totals AS (
    SELECT period_name, count(*) FILTER (is_current) AS readings, count(*) FILTER (is_current AND downtime > 0) AS outages,
        sum(if(is_current, downtime, 0))::BIGINT AS downtime_min,
        sum(if(is_current, 0, downtime))::BIGINT AS previous_downtime_min,
        nullif(count(*) FILTER (NOT is_current), 0) AS previous_readings
    FROM row_uptime_readings
    GROUP BY period_name
)
SELECT * EXCLUDE (previous_readings), round_even(1e4 * (readings - downtime_min) / readings, 0) / 100 AS uptime,
    coalesce(round_even(1e4 * (previous_readings - previous_downtime_min) / previous_readings, 0) / 100, 0)
        AS previous_uptime,
    2 * downtime_min - previous_downtime_min AS projected_downtime_min,
    CASE WHEN uptime >= 99 THEN 45 WHEN uptime >= 97 THEN 38 WHEN uptime >= 95 THEN 30 WHEN uptime >= 90 THEN 20 ELSE 10 END
    + CASE WHEN downtime_min * 100 <= readings THEN 25 WHEN downtime_min * 100 <= 3 * readings THEN 18
        WHEN downtime_min * 100 <= 5 * readings THEN 10 ELSE 5 END
    + 15
    + CASE WHEN outages = 0 THEN 10 WHEN outages <= 2 THEN 7 WHEN outages <= 5 THEN 4 ELSE 1 END AS health_score,
    CASE WHEN health_score >= 85 THEN 'saudável' WHEN health_score >= 70 THEN 'degradada'
        WHEN health_score >= 50 THEN 'crítica' ELSE 'colapso' END AS status,
    if(uptime < previous_uptime, 35, 0) + if(downtime_min > previous_downtime_min, 25, 0) + if(outages >= 5, 20, 0)
        AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'alto' WHEN risk_score >= 40 THEN 'medio' ELSE 'baixo' END AS risk_level
FROM totals
