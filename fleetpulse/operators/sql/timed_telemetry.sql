-- Every telemetry row with its capture time, null if invalid, and with non-finite numbers as null.
SELECT * REPLACE (
        if(isfinite(disco_percentual), disco_percentual, NULL) AS disco_percentual,
        if(isfinite(frequencia_max), frequencia_max, NULL) AS frequencia_max,
        if(isfinite(frequencia_atual), frequencia_atual, NULL) AS frequencia_atual,
        if(isfinite(cpu_percentual), cpu_percentual, NULL) AS cpu_percentual,
        if(isfinite(ram_total), ram_total, NULL) AS ram_total,
        if(isfinite(ram_disponivel), ram_disponivel, NULL) AS ram_disponivel,
        if(isfinite(ram_percentual), ram_percentual, NULL) AS ram_percentual,
        if(isfinite(latencia), latencia, NULL) AS latencia,
        if(isfinite(temperatura_atual), temperatura_atual, NULL) AS temperatura_atual,
        if(isfinite(temperatura_alta), temperatura_alta, NULL) AS temperatura_alta,
        if(isfinite(temperatura_critica), temperatura_critica, NULL) AS temperatura_critica
    ),
    date_trunc('minute', captured_at) AS minute_ts,
    captured_at::DATE AS report_date
FROM (
    SELECT *, if(strftime(parsed, '%d-%m-%Y %H:%M:%S') = data_hora, parsed, NULL) AS captured_at
    FROM (SELECT *, try_strptime(data_hora, '%d-%m-%Y %H:%M:%S') AS parsed FROM raw_telemetry)
)
