-- uses: network_minute_rates
SELECT *, max(minute_ts) OVER link_day AS latest, count(*) OVER link_day AS day_readings,
    round_even(round(latencia * 1e6) / 1e5, 0) / 10 AS shown_latency
FROM network_minute_rates JOIN minute_readings USING (id_display, minute_ts, id_empresa)
WHERE download_mbs IS NOT NULL AND upload_mbs IS NOT NULL
WINDOW link_day AS (PARTITION BY id_empresa, id_display, report_date)
