-- uses: accepted_telemetry
SELECT seq, report_date, minute_ts, id_empresa, id_display, id_zona, total_disco_gb, disco_usado_gb, disco_livre_gb,
    disco_percentual, processador_nome, nucleos_fiscos, nucleos_totais, frequencia_max_ghz, frequencia_atual_ghz,
    cpu_percentual, ram_total_gb, ram_disponivel_gb, ram_percentual, upload_mb, download_mb, errin, dropin, mtu,
    latencia, conn_established, conn_listen, conn_time_wait, conn_close_wait, conn_syn_sent, mac, ip, boot_time,
    temperatura_atual, temperatura_alta, temperatura_critica
FROM accepted_telemetry
