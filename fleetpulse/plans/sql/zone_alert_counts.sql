-- uses: reported_values
SELECT id_empresa, id_zona, report_date, coalesce(metric, 'total') AS metric,
    count(*) FILTER (rose) AS alerts, count(DISTINCT id_display) FILTER (rose) AS alerted_displays
FROM (
    SELECT *, above AND NOT lag(above, 1, false)
        OVER (PARTITION BY id_empresa, id_zona, id_display, report_date, metric ORDER BY minute_ts) AS rose
    FROM reported_values
)
GROUP BY id_empresa, id_zona, report_date, ROLLUP (metric)
