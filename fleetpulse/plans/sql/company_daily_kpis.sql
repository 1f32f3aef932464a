-- uses: zone_daily_uptime, zone_alert_counts
SELECT id_empresa, report_date, sum(displays)::BIGINT AS displays, count(*) AS zone_count,
    count(*) FILTER (alerts > 0) AS zones_with_alerts,
    round_even(sum(round(uptime * 100)) / count(*), 0) / 100 AS uptime,
    first(id_zona ORDER BY alerts DESC, id_zona) AS critical_zone, first(id_zona ORDER BY alerts, id_zona) AS stable_zone
FROM zone_daily_uptime JOIN zone_alert_counts USING (id_empresa, id_zona, report_date)
WHERE metric = 'total'
GROUP BY ALL
