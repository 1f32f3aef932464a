-- uses: minute_readings
SELECT id_display, minute_ts, id_empresa, id_zona, coalesce(nome, 'Zona ' || id_zona) AS zone_name, mac, ip,
    processador_nome, cpu_percentual, ram_percentual, disco_percentual,
    count(*) OVER history AS readings, min(minute_ts) OVER history AS first_minute,
    date_diff('minute', minute_ts, max(minute_ts) OVER ()) AS silent_min
FROM minute_readings LEFT JOIN zones USING (id_zona)
WINDOW history AS (PARTITION BY id_display)
QUALIFY minute_ts = max(minute_ts) OVER history
