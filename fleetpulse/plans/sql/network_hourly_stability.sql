-- uses: rated_readings
SELECT id_empresa, id_display, date_trunc('hour', minute_ts) AS hour_start, count(*) AS readings,
    round_even(1e3 * count(*) / 60, 0) / 10 AS uptime,
    round_even(sum(round(latencia * 1e6)) / nullif(1e5 * count(latencia), 0), 0) / 10 AS mean_latency,
    coalesce(sum(dropin_delta), 0)::BIGINT AS dropped_packets
FROM rated_readings
GROUP BY ALL
