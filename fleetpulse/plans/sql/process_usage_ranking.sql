-- uses: timed_processes
WITH sampled AS (
    SELECT * FROM timed_processes
    WHERE id_empresa IS NOT NULL AND id_display IS NOT NULL AND pid IS NOT NULL AND nome IS NOT NULL AND memoria IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_display, minute_ts, pid ORDER BY seq) = 1
)
SELECT id_empresa, (row_number() OVER (PARTITION BY id_empresa ORDER BY sum(memoria) DESC, nome))::INT AS usage_rank,
    nome, count(*) AS samples, count(DISTINCT id_display) AS displays, avg(memoria) / 2 ** 20 AS mean_memory_mb,
    max(memoria) / 2 ** 20 AS peak_memory_mb, avg(uso_cpu) AS mean_cpu
FROM sampled
GROUP BY id_empresa, nome
QUALIFY usage_rank <= 5
