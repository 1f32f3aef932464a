-- uses: minute_readings
SELECT id_display, minute_ts, seq, id_empresa, id_zona, cpu_percentual, ram_percentual, disco_percentual, latencia,
    upload_mb, download_mb, mac, boot_time
FROM minute_readings
