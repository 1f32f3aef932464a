-- Each reading with the downtime it carries within its company, zone and display.
-- uses: minute_readings
SELECT id_empresa, id_zona, id_display, minute_ts, report_date,
    date_diff('minute', lag(minute_ts) OVER (PARTITION BY id_empresa, id_zona, id_display ORDER BY minute_ts), minute_ts)
        AS gap,
    if(gap > 2, gap - 1, 0) AS downtime
FROM minute_readings
