-- uses: period_readings
WITH sides AS (
    SELECT period_name, is_current, count(DISTINCT id_display) AS displays, count(*) FILTER (downtime > 0) AS outages,
        sum(downtime)::BIGINT AS downtime_min,
        greatest(round_even(1e4 * (displays * days * 1440 - downtime_min) / (displays * days * 1440), 0), 0) / 100
            AS availability,
        downtime_min / ((SELECT count(DISTINCT id_display) FROM minute_readings) * days * 1440) AS downtime_fraction
    FROM period_readings
    GROUP BY period_name, days, is_current
)
SELECT recent.* EXCLUDE (is_current), coalesce(earlier.displays, 0) AS previous_displays,
    coalesce(earlier.outages, 0) AS previous_outages, coalesce(earlier.downtime_min, 0) AS previous_downtime_min,
    coalesce(earlier.availability, 100) AS previous_availability,
    coalesce(earlier.downtime_fraction, 0) AS previous_downtime_fraction
FROM sides AS recent LEFT JOIN sides AS earlier ON earlier.period_name = recent.period_name AND NOT earlier.is_current
WHERE recent.is_current
