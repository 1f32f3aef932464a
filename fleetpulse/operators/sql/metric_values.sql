-- Each reading once per alert metric.
-- uses: minute_readings
SELECT *, coalesce(metric_value > ceiling, false) AS above
FROM (
    SELECT seq, id_empresa, id_zona, id_display, minute_ts, report_date,
        unnest(['cpu', 'ram', 'disco', 'latencia']) AS metric,
        unnest([cpu_percentual, ram_percentual, disco_percentual, latencia]) AS metric_value,
        unnest([49, 59, 59, 20]) AS ceiling
    FROM minute_readings
)
