-- uses: accepted_telemetry
WITH pinged AS (
    SELECT DISTINCT seq, id_empresa, id_zona, captured_at, latencia
    FROM accepted_telemetry
    WHERE id_zona IS NOT NULL AND latencia IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(captured_at)) <= 600e6
)
SELECT id_empresa, id_zona, time_bucket(INTERVAL 15 MINUTE, captured_at) - to_minutes(back) AS window_start,
    count(*) AS pings, count(*) FILTER (latencia < 0) AS lost_pings,
    avg(latencia) FILTER (latencia >= 0) AS mean_latency, max(latencia) FILTER (latencia >= 0) AS max_latency
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM pinged)
GROUP BY ALL
