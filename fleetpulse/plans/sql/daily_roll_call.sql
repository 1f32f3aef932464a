-- Every company's macs on every date of the fleet, with the first hour in which they were heard.
-- uses: accepted_telemetry, company_macs
SELECT id_empresa, mac, report_date, first_hour
FROM (SELECT *, unnest((SELECT list(DISTINCT report_date) FROM accepted_telemetry)) AS report_date FROM company_macs)
LEFT JOIN (SELECT mac, report_date, min(hour(minute_ts)) AS first_hour FROM accepted_telemetry GROUP BY ALL)
    USING (mac, report_date)
