-- The fleet's periods with their repair times and the goal.
-- uses: fleet_period_availability, ticket_period_metrics
SELECT *, coalesce(
        (SELECT meta_disponibilidade FROM service_contracts WHERE fk_empresa = 1 ORDER BY id_contrato LIMIT 1), 95
    ) AS goal
FROM fleet_period_availability
JOIN operations_periods USING (period_name)
JOIN (SELECT period_name, mttr_min FROM ticket_period_metrics WHERE side = 'current') USING (period_name)
JOIN (SELECT period_name, mttr_min AS previous_mttr_min FROM ticket_period_metrics WHERE side = 'previous')
    USING (period_name)
