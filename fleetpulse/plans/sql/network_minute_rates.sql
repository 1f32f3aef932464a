-- uses: minute_readings
WITH compared AS (
    SELECT id_display, minute_ts, id_empresa,
        date_diff('second', lag(minute_ts) OVER display_day, minute_ts) AS elapsed_s,
        row_number() OVER display_day = 1 OR boot_mark IS DISTINCT FROM lag(boot_mark) OVER display_day AS rebooted,
        [download_mb, upload_mb, download_mb - lag(download_mb) OVER display_day, upload_mb - lag(upload_mb) OVER display_day]
            AS amounts,
        [dropin - lag(dropin) OVER display_day, errin - lag(errin) OVER display_day] AS rises
    FROM minute_readings
    WINDOW display_day AS (PARTITION BY id_display, report_date ORDER BY minute_ts)
), measured AS (
    SELECT *,
        [if(rebooted OR mb < 0, 0, round_even(round(mb * 100) * 100 / elapsed_s, 0) / 1e4) FOR mb IN amounts] AS rates,
        [if(rebooted OR rise < 0, 0, rise) FOR rise IN rises] AS losses
    FROM compared
)
SELECT id_display, minute_ts, id_empresa, elapsed_s, rebooted, rates[1] AS download_mbs, rates[2] AS upload_mbs,
    rates[3] AS download_delta_mbs, rates[4] AS upload_delta_mbs, losses[1] AS dropin_delta, losses[2] AS errin_delta
FROM measured
