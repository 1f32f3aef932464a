-- Readings once per operations period in whose current or previous side they lie.
-- uses: series_gaps, operations_periods
SELECT *, minute_ts >= latest - to_days(days) AS is_current
FROM (SELECT *, max(minute_ts) OVER () AS latest FROM series_gaps)
JOIN operations_periods ON minute_ts >= latest - to_days(2 * days)
