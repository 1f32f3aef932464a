-- uses: display_hourly_availability
SELECT id_empresa, id_zona, hour_start, count(*) AS displays,
    round_even(sum(round(uptime * 100)) / count(*), 0) / 100 AS uptime
FROM display_hourly_availability
GROUP BY ALL
