-- The bounds of both sides of each period, counted back from the latest ticket time.
-- uses: typed_tickets, operations_periods
SELECT period_name, side, latest - to_days(days * (back + 1)) AS since, latest - to_days(days * back) AS until
FROM (
    SELECT *, unnest(['current', 'previous']) AS side, unnest([0, 1]) AS back,
        (SELECT max(greatest(created_at, resolved_at)) FROM typed_tickets) AS latest
    FROM operations_periods
)
