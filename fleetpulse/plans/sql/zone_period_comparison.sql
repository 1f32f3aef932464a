-- uses: period_readings
SELECT * EXCLUDE (days, possible),
    greatest(round_even(1e4 * (possible - downtime_min) / possible, 0), 0) / 100 AS availability,
    greatest(round_even(1e4 * (possible - previous_downtime_min) / possible, 0), 0) / 100 AS previous_availability,
    round((availability - previous_availability) * 100) / 100 AS availability_change,
    CASE sign(availability_change) WHEN 1 THEN 'melhora' WHEN -1 THEN 'piora' ELSE 'estável' END AS trend,
    CASE WHEN outages >= 5 THEN 'alto' WHEN outages >= 3 THEN 'médio' ELSE 'baixo' END AS risk
FROM (
    SELECT period_name, days, id_empresa, id_zona, count(DISTINCT id_display) FILTER (is_current) AS displays,
        count(DISTINCT id_display) FILTER (is_current AND downtime > 0) AS affected_displays,
        count(*) FILTER (is_current AND downtime > 0) AS outages,
        sum(if(is_current, downtime, 0))::BIGINT AS downtime_min,
        sum(if(is_current, 0, downtime))::BIGINT AS previous_downtime_min,
        nullif(displays * days * 1440, 0) AS possible
    FROM period_readings
    GROUP BY period_name, days, id_empresa, id_zona
)
WHERE displays > 0
