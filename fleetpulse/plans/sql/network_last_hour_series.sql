-- uses: rated_readings
SELECT id_display, minute_ts, id_empresa, date_diff('minute', minute_ts, latest)::INT AS minutes_before,
    download_mbs, upload_mbs, shown_latency AS latencia
FROM rated_readings
WHERE minutes_before <= 60
