-- uses: typed_tickets
WITH means AS (
    SELECT id_zona, sum(repair_ms) / count(*) AS mean_ms,
        printf('Zona %d (Média: %.1f min)', id_zona, round_even(sum(repair_ms) / (6e3 * count(*)), 0)::BIGINT / 10) AS label
    FROM typed_tickets
    WHERE id_zona IS NOT NULL AND repair_ms IS NOT NULL
    GROUP BY id_zona
)
SELECT count(*) - count(resolution_text) AS open_tickets, count(resolution_text) AS closed_tickets,
    coalesce(round_even(sum(repair_ms) / nullif(600 * count(repair_ms), 0), 0) / 100, 0) AS mttr_min,
    coalesce(round_even(min(repair_ms) / 600, 0) / 100, 0) AS best_min,
    coalesce(round_even(max(repair_ms) / 600, 0) / 100, 0) AS worst_min,
    coalesce((SELECT label FROM means ORDER BY mean_ms, id_zona LIMIT 1), 'N/A') AS best_zone,
    coalesce((SELECT label FROM means ORDER BY mean_ms DESC, id_zona LIMIT 1), 'N/A') AS worst_zone
FROM typed_tickets
