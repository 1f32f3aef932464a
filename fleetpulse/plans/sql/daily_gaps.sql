-- Each reading with the minutes it adds to its series' offline time of that date.
-- uses: minute_readings
SELECT id_empresa, id_zona, id_display, report_date, minute_ts,
    greatest(date_diff('minute', lag(minute_ts) OVER (series_day ORDER BY minute_ts), minute_ts) - 1.5, 0)::DOUBLE AS offline,
    count(*) OVER series_day AS day_readings
FROM minute_readings
WINDOW series_day AS (PARTITION BY id_empresa, id_zona, id_display, report_date)
