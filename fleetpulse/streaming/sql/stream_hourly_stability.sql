-- uses: minute_readings
SELECT id_empresa, id_display, date_trunc('hour', minute_ts) AS hour_start, count(*) AS readings,
    round_even(1e3 * count(*) / 60, 0) / 10 AS uptime, avg(latencia) AS mean_latency,
    count(*) FILTER (latencia = -1) AS lost_pings
FROM minute_readings
GROUP BY ALL
