-- uses: uploaded_telemetry, uploaded_processes
WITH machines AS (
    SELECT * EXCLUDE (id_display, id_empresa) FROM uploaded_telemetry
    WHERE mac IS NOT NULL AND ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, mac, minute_ts ORDER BY object_key, line_no) = 1
), lists AS (
    SELECT file_date, mac, ip, minute_ts,
        list({pid: pid, usuario: usuario, nome: nome, memoria_mb: memoria_mb, uso_cpu: uso_cpu}
            ORDER BY memoria_mb DESC NULLS LAST, pid)[1:5] AS top_processes
    FROM (
        SELECT * FROM uploaded_processes
        WHERE pid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_date, mac, ip, minute_ts, pid ORDER BY object_key, line_no) = 1
    )
    GROUP BY file_date, mac, ip, minute_ts
), owners AS (
    SELECT mac_addres AS mac, id_display, fk_empresa AS id_empresa FROM displays
    WHERE fk_empresa IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mac_addres ORDER BY id_display) = 1
)
SELECT file_date, id_display, minute_ts, id_empresa, mac, cpu_percentual, ram_percentual, ram_total_gb,
    round((ram_total_gb - ram_disponivel_gb) * 100) / 100 AS ram_used_gb, disco_percentual, total_disco_gb,
    disco_usado_gb, upload_mb, download_mb, top_processes
FROM machines JOIN lists USING (file_date, mac, ip, minute_ts) JOIN owners USING (mac)
