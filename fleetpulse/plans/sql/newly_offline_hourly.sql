-- uses: accepted_telemetry, company_macs
WITH heard AS (
    SELECT DISTINCT mac, date_trunc('hour', minute_ts) AS hour_start FROM accepted_telemetry
), hourly AS (
    SELECT id_empresa, hour_start, count(*) AS new_offline, list(mac ORDER BY mac) AS macs
    FROM (SELECT mac, hour_start + INTERVAL 1 HOUR AS hour_start FROM heard EXCEPT SELECT * FROM heard)
    JOIN company_macs USING (mac)
    WHERE hour_start <= (SELECT max(hour_start) FROM heard)
    GROUP BY ALL
)
SELECT *,
    (sum(new_offline) OVER (PARTITION BY id_empresa, hour_start::DATE ORDER BY hour_start))::BIGINT AS incidents_today,
    (SELECT coalesce(sum(new_offline), 0)::BIGINT FROM hourly AS earlier
     WHERE earlier.id_empresa = hourly.id_empresa AND earlier.hour_start::DATE = hourly.hour_start::DATE - 1)
        AS incidents_yesterday
FROM hourly
