-- uses: timed_telemetry
SELECT id_empresa, received_at::DATE AS landed_date, count(*) AS total_rows, count(*) - count(DISTINCT seq) AS copies,
    count(*) FILTER (captured_at IS NULL) AS bad_time,
    count(*) FILTER (id_empresa IS NULL OR id_zona IS NULL OR id_display IS NULL) AS missing_id,
    count(*) FILTER (cpu_percentual + ram_percentual + disco_percentual + latencia IS NULL) AS missing_measure,
    count(*) FILTER (least(cpu_percentual, ram_percentual, disco_percentual) < 0
        OR greatest(cpu_percentual, ram_percentual, disco_percentual) > 100) AS out_of_range,
    count(*) FILTER (latencia = -1) AS lost_pings,
    count(*) FILTER (received_at > captured_at + INTERVAL 10 MINUTE) AS late_rows,
    floor(max(epoch_us(received_at) - epoch_us(captured_at)) / 1e6)::BIGINT AS max_delay_s
FROM timed_telemetry
GROUP BY ALL
