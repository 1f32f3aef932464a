-- uses: series_gaps
SELECT id_empresa, id_zona, id_display,
    minute_ts - to_minutes(downtime) AS started_at, minute_ts AS ended_at, downtime AS downtime_min
FROM series_gaps
WHERE downtime > 0
