-- uses: minute_readings
SELECT processador_nome, hour(minute_ts)::INT AS hour_of_day, count(*) AS readings, count(*) FILTER (hot) AS hot_readings,
    count(*) FILTER (temperatura_atual >= temperatura_critica) AS critical_readings,
    count(DISTINCT id_display) FILTER (hot) AS hot_displays, max(temperatura_atual) AS max_temperature,
    avg(clock) FILTER (hot) AS hot_clock_ratio, avg(clock) FILTER (NOT hot) AS normal_clock_ratio
FROM (
    SELECT *, temperatura_atual >= temperatura_alta AS hot,
        frequencia_atual / if(frequencia_max > 0, frequencia_max, NULL) AS clock
    FROM minute_readings
)
WHERE hot IS NOT NULL
GROUP BY ALL
