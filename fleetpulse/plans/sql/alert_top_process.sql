-- uses: alert_episodes, timed_processes
WITH samples AS (
    SELECT * FROM timed_processes
    WHERE id_display IS NOT NULL AND pid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_display, minute_ts, pid ORDER BY seq) = 1
)
SELECT alert.id_display, metric, started_at, minute_ts AS list_minute, pid, nome, uso_cpu, memoria
FROM alert_episodes AS alert
LEFT JOIN samples
    ON samples.id_display = alert.id_display AND minute_ts BETWEEN started_at - INTERVAL 5 MINUTE AND started_at
WHERE metric IN ('cpu', 'ram')
QUALIFY row_number() OVER (
    PARTITION BY alert.id_display, metric, started_at
    ORDER BY minute_ts DESC, if(metric = 'cpu', uso_cpu, memoria) DESC NULLS LAST, pid
) = 1
