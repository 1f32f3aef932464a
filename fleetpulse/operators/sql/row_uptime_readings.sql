-- Readings once per period of the simpler dashboard in whose current or previous side they lie.
-- uses: zone_gaps
SELECT *, minute_ts >= latest - to_days(days) AS is_current
FROM (SELECT *, max(minute_ts) OVER () AS latest FROM zone_gaps)
JOIN (VALUES ('semanal', 7), ('quinzenal', 14), ('mensal', 30)) AS periods(period_name, days)
    ON minute_ts >= latest - to_days(2 * days)
