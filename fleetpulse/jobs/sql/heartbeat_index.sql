-- uses: minute_readings
SELECT id_empresa, id_zona, id_display, report_date, date_trunc('hour', minute_ts) AS hour_start,
       sum(1::BIGINT << minute(minute_ts))::BIGINT AS minutes
FROM minute_readings
GROUP BY ALL
