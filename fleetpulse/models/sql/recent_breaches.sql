-- The tickets opened in the last fortnight, and whether their repair took longer than the SLA allows.
-- uses: typed_tickets
SELECT issue_key, repair_ms > 45 * 60000 AS breached
FROM typed_tickets
WHERE created_at >= (SELECT max(created_at) FROM typed_tickets) - INTERVAL 14 DAY
