-- uses: daily_roll_call
SELECT id_empresa, report_date, count(*) AS registered, count(first_hour) AS online,
    count(*) - count(first_hour) AS offline,
    coalesce(list(mac ORDER BY mac) FILTER (first_hour IS NULL), []) AS offline_macs
FROM daily_roll_call
GROUP BY ALL
