-- uses: ticket_windows
SELECT period_name, id_zona, count(*) AS closed, round_even(sum(repair_ms) / (6e3 * count(*)), 0) / 10 AS mttr_min,
    row_number() OVER fastest AS zone_rank, row_number() OVER fastest = 1 AS is_best,
    row_number() OVER (PARTITION BY period_name ORDER BY sum(repair_ms) / count(*) DESC, id_zona) = 1 AS is_worst
FROM ticket_windows JOIN typed_tickets ON resolved_at BETWEEN since AND until
WHERE side = 'current' AND id_zona IS NOT NULL AND repair_ms IS NOT NULL
GROUP BY period_name, id_zona
WINDOW fastest AS (PARTITION BY period_name ORDER BY sum(repair_ms) / count(*), id_zona)
