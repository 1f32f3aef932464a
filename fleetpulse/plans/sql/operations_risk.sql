-- uses: fleet_standing
SELECT period_name,
    if(availability < previous_availability, 35, 0) + if(downtime_min > previous_downtime_min, 25, 0)
        + if(mttr_min > previous_mttr_min, 20, 0) + if(outages >= 5, 20, 0) AS risk_score,
    allowance / 1e6 AS allowed_min,
    (greatest(allowance - downtime_min * 1000000, 0) * days // nullif(downtime_min * 1000000, 0))::BIGINT AS days_to_breach,
    CASE WHEN risk_score >= 70 OR days_to_breach <= 3 THEN 'alto'
        WHEN risk_score >= 40 OR days_to_breach <= 7 THEN 'médio' ELSE 'baixo' END AS risk_level
FROM (
    -- The allowance is taken in millionths of a minute, which is a whole number.
    SELECT *, round((100 - goal) * 1e4)::HUGEINT * days * 1440 * (SELECT count(DISTINCT id_display) FROM minute_readings)
        AS allowance
    FROM fleet_standing
)
