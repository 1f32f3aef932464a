-- uses: timed_processes
WITH sampled AS (
    SELECT *, memoria / 2 ** 20 AS mb, hour(minute_ts) * 60 + minute(minute_ts) AS minute_of_day
    FROM timed_processes
    WHERE id_display IS NOT NULL AND pid IS NOT NULL AND nome IS NOT NULL AND memoria IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_display, minute_ts, pid ORDER BY seq) = 1
)
SELECT id_display, report_date, pid, nome, count(*) AS samples, regr_slope(mb, minute_of_day) AS slope_mb_per_min,
    regr_r2(mb, minute_of_day) AS r_squared, arg_min(mb, minute_ts) AS first_mb, arg_max(mb, minute_ts) AS last_mb
FROM sampled
GROUP BY ALL
HAVING samples >= 10 AND slope_mb_per_min > 1 AND r_squared > 0.8
