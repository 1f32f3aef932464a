-- uses: minute_readings
SELECT *, if(growth_gb_per_day > 0.001, greatest(free_gb / nullif(growth_gb_per_day, 0), 0), NULL) AS days_to_full
FROM (
    SELECT id_display, count(*) AS readings, max(minute_ts) AS last_minute,
        arg_max(total_disco - disco_usado, minute_ts) / 2 ** 30 AS free_gb,
        regr_slope((disco_usado - least_used) / 2 ** 30, date_diff('minute', earliest, minute_ts) / 1440)
            AS growth_gb_per_day
    FROM (
        SELECT *, min(minute_ts) OVER history AS earliest, min(disco_usado) OVER history AS least_used
        FROM minute_readings
        WHERE disco_usado IS NOT NULL AND total_disco IS NOT NULL
        WINDOW history AS (PARTITION BY id_display)
    )
    GROUP BY id_display
)
WHERE readings >= 30
