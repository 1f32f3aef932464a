-- uses: ticket_windows
SELECT period_name, side,
    (SELECT count(*) FROM typed_tickets WHERE created_at BETWEEN since AND until) AS opened,
    count(resolved_at) AS closed,
    coalesce(round_even(sum(repair_ms) / nullif(6e3 * count(repair_ms), 0), 0) / 10, 0) AS mttr_min,
    coalesce(round_even(min(repair_ms) / 6e3, 0) / 10, 0) AS best_min,
    coalesce(round_even(max(repair_ms) / 6e3, 0) / 10, 0) AS worst_min,
    coalesce(round_even(1e3 * count(*) FILTER (repair_ms <= 45 * 60000) / nullif(closed, 0), 0) / 10, 0) AS within_sla_pct
FROM ticket_windows LEFT JOIN typed_tickets ON resolved_at BETWEEN since AND until
GROUP BY period_name, side, since, until
