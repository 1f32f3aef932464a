-- uses: minute_readings
SELECT id_display, minute_ts, id_empresa, id_zona, boot_time, previous_boot_time, gap_min, gap_min > 2 AS after_outage,
    (row_number() OVER (PARTITION BY id_display ORDER BY minute_ts))::INT AS reboot_no
FROM (
    SELECT *, lag(boot_time) OVER history AS previous_boot_time, lag(boot_mark) OVER history AS previous_mark,
        date_diff('minute', lag(minute_ts) OVER history, minute_ts) AS gap_min
    FROM minute_readings
    WHERE boot_time IS NOT NULL
    WINDOW history AS (PARTITION BY id_display ORDER BY minute_ts)
)
WHERE boot_mark <> previous_mark
