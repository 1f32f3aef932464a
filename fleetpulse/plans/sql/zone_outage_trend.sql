-- uses: period_readings
SELECT *, [
        greatest(daily_outages[-1] + k * (daily_outages[-1] - daily_outages[-2]), 0)
        FOR k IN [1, 2, 3, 4] IF len(daily_outages) > 1
    ] AS projection
FROM (
    SELECT period_name, id_empresa, id_zona,
        coalesce(list(report_date ORDER BY report_date) FILTER (outages > 0), []) AS outage_dates,
        coalesce(list(outages ORDER BY report_date) FILTER (outages > 0), []) AS daily_outages
    FROM (
        SELECT period_name, id_empresa, id_zona, report_date, count(*) FILTER (downtime > 0) AS outages
        FROM period_readings
        WHERE is_current
        GROUP BY ALL
    )
    GROUP BY ALL
)
