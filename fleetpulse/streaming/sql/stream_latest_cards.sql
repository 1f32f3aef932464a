-- uses: minute_readings
SELECT id_display, minute_ts, id_empresa, id_zona, cpu_percentual, ram_percentual, disco_percentual,
    frequencia_atual_ghz, temperatura_atual, temperatura_alta
FROM minute_readings
QUALIFY minute_ts = max(minute_ts) OVER (PARTITION BY id_display)
