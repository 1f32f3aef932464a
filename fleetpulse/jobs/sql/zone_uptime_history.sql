-- uses: zone_daily_uptime
SELECT id_empresa, id_zona, report_date, uptime,
    (row_number() OVER (PARTITION BY id_empresa, id_zona ORDER BY report_date DESC))::INT AS recency
FROM zone_daily_uptime
QUALIFY recency <= 7
