-- uses: minute_readings
SELECT id_display, avg(cpu_percentual) FILTER (cpu_percentual >= 0) AS mean_cpu,
    avg(ram_percentual) FILTER (ram_percentual >= 0) AS mean_ram, avg(latencia) FILTER (latencia >= 0) AS mean_latency
FROM minute_readings
GROUP BY id_display
HAVING mean_cpu + mean_ram + mean_latency IS NOT NULL
