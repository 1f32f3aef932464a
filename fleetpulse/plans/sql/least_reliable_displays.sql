-- uses: series_gaps
WITH totals AS (
    SELECT id_empresa, id_display, count(*) AS readings, count(*) FILTER (downtime > 0) AS outages,
        sum(downtime)::BIGINT AS downtime_min, max(downtime) AS longest_outage_min,
        max(minute_ts) FILTER (downtime > 0) AS last_recovered_at
    FROM series_gaps
    GROUP BY ALL
)
SELECT id_empresa,
    (row_number() OVER (PARTITION BY id_empresa ORDER BY outages DESC, downtime_min DESC, id_display))::INT AS failure_rank,
    id_display, readings, outages, downtime_min, longest_outage_min,
    readings / outages AS mtbf_min, downtime_min / outages AS mean_recovery_min, last_recovered_at
FROM totals
WHERE outages > 0
QUALIFY failure_rank <= 5
