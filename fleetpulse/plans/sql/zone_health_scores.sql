-- uses: zone_period_comparison, ticket_zone_ranking
SELECT period_name, id_empresa, id_zona, availability, outages, repair AS mttr_min,
    CASE WHEN availability >= 99 THEN 45 WHEN availability >= 97 THEN 38 WHEN availability >= 95 THEN 30
        WHEN availability >= 90 THEN 20 ELSE 10 END
    + CASE WHEN fraction <= 0.01 THEN 25 WHEN fraction <= 0.03 THEN 18 WHEN fraction <= 0.05 THEN 10 ELSE 5 END
    + CASE WHEN repair <= 35 THEN 20 WHEN repair <= 60 THEN 15 WHEN repair <= 120 THEN 8 ELSE 3 END
    + CASE WHEN outages = 0 THEN 10 WHEN outages <= 2 THEN 7 WHEN outages <= 5 THEN 4 ELSE 1 END AS health_score,
    CASE WHEN health_score >= 85 THEN 'saudável' WHEN health_score >= 70 THEN 'degradada'
        WHEN health_score >= 50 THEN 'crítica' ELSE 'colapso' END AS status
FROM (
    SELECT *, downtime_min / (displays * days * 1440) AS fraction, coalesce(mttr_min, 0) AS repair
    FROM zone_period_comparison
    JOIN operations_periods USING (period_name)
    LEFT JOIN ticket_zone_ranking USING (period_name, id_zona)
)
