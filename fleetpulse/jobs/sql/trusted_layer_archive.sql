-- uses: trusted_telemetry, trusted_processes
WITH stored AS (
    SELECT 'telemetry' AS layer, id_empresa, report_date, seq, id_display, minute_ts FROM trusted_telemetry
    UNION ALL
    SELECT 'processes', id_empresa, report_date, seq, id_display, minute_ts FROM trusted_processes
),
landings AS (SELECT received_at FROM raw_telemetry UNION ALL SELECT received_at FROM raw_processes)
SELECT layer, id_empresa, report_date,
    if((SELECT max(received_at)::DATE FROM landings) > last_day(report_date) + 7, 'archive', 'live') AS store,
    count(*) AS stored_rows, count(DISTINCT seq) AS distinct_seqs, count(DISTINCT id_display) AS displays,
    min(minute_ts) AS first_minute, max(minute_ts) AS last_minute
FROM stored
GROUP BY layer, id_empresa, report_date
