-- uses: minute_readings
SELECT id_empresa, id_zona, report_date, count(DISTINCT id_display) AS displays,
    sum(if(same_boot, greatest(received, 0), 0))::BIGINT AS download_bytes,
    sum(if(same_boot, greatest(sent, 0), 0))::BIGINT AS upload_bytes,
    sum(if(same_boot, greatest(dropped, 0), 0))::BIGINT AS dropped_packets,
    sum(if(same_boot, greatest(failed, 0), 0))::BIGINT AS input_errors
FROM (
    SELECT *, boot_mark IS NOT DISTINCT FROM lag(boot_mark) OVER history AS same_boot,
        download - lag(download) OVER history AS received, upload - lag(upload) OVER history AS sent,
        dropin - lag(dropin) OVER history AS dropped, errin - lag(errin) OVER history AS failed
    FROM minute_readings
    WINDOW history AS (PARTITION BY id_display ORDER BY minute_ts)
)
GROUP BY ALL
