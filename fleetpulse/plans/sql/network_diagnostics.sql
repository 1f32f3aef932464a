-- uses: rated_readings
SELECT id_empresa, id_display, report_date, speeds[1] AS download_label, speeds[2] AS upload_label,
    CASE WHEN mtu = 65536 THEN 'loopback' WHEN mtu = 9000 THEN 'jumbo frame' WHEN mtu IS NOT NULL THEN 'padrão' END
        AS mtu_class,
    download_mbs > 0 AS download_active, coalesce(latencia < 100, false) AS latency_ok,
    coalesce(mtu = 1500, false) AS mtu_standard
FROM (
    -- A rate is taken in ten-thousandths of a MB/s, which is a whole number.
    SELECT *, [
        CASE WHEN rate >= 1024e4 THEN printf('%.2f GB/s', round_even(rate / 102400, 0) / 100)
            WHEN rate >= 1e4 THEN printf('%.2f MB/s', round_even(rate / 100, 0) / 100)
            WHEN rate * 1024 >= 1e4 THEN printf('%.1f KB/s', round_even(rate * 1024 / 1e3, 0) / 10)
            ELSE printf('%.0f B/s', round_even(rate * 2 ** 20 / 1e4, 0)) END
        FOR rate IN [round(download_mbs * 1e4), round(upload_mbs * 1e4)]
    ] AS speeds
    FROM rated_readings
    WHERE minute_ts = latest
)
