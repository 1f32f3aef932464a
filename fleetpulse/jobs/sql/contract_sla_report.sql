-- uses: ticket_windows
WITH owners AS (
    SELECT id_empresa, coalesce((
        SELECT sla FROM service_contracts WHERE fk_empresa = coalesce(id_empresa, 1) ORDER BY id_contrato LIMIT 1
    ), 45) AS sla_min
    FROM (SELECT id_empresa FROM raw_telemetry UNION SELECT NULL)
), recent AS (
    SELECT id_zona, created_at BETWEEN since AND until AS was_opened, resolved_at BETWEEN since AND until AS was_closed,
        if(was_closed, repair_ms, NULL) AS ms
    FROM typed_tickets, ticket_windows
    WHERE period_name = 'mensal' AND side = 'current'
), covered AS (
    SELECT id_empresa, recent.*
    FROM recent JOIN (SELECT DISTINCT id_empresa, id_zona FROM raw_telemetry) USING (id_zona)
    WHERE id_empresa IS NOT NULL
    UNION ALL
    SELECT NULL, * FROM recent
), judged AS (
    SELECT owners.*, covered.* EXCLUDE (id_empresa),
        if(id_zona IS NULL, NULL, avg(ms) OVER (PARTITION BY owners.id_empresa, id_zona)) AS zone_mean
    FROM owners LEFT JOIN covered ON owners.id_empresa IS NOT DISTINCT FROM covered.id_empresa
)
SELECT id_empresa, sla_min, count(*) FILTER (was_opened) AS opened, count(*) FILTER (was_closed) AS closed,
    coalesce(round_even(sum(ms) / nullif(6e3 * count(ms), 0), 0) / 10, 0) AS mttr_min,
    coalesce(round_even(min(ms) / 6e3, 0) / 10, 0) AS best_min,
    coalesce(round_even(max(ms) / 6e3, 0) / 10, 0) AS worst_min,
    coalesce(round_even(1e3 * count(*) FILTER (ms <= sla_min * 6e4) / nullif(closed, 0), 0) / 10, 0) AS within_sla_pct,
    first(id_zona ORDER BY zone_mean, id_zona) FILTER (zone_mean IS NOT NULL) AS best_zone,
    first(id_zona ORDER BY zone_mean DESC, id_zona) FILTER (zone_mean IS NOT NULL) AS worst_zone
FROM judged
GROUP BY id_empresa, sla_min
