-- uses: display_span_availability
SELECT id_empresa, id_zona, report_date, count(*) AS displays,
    round_even(sum(round(uptime * 100)) / count(*), 0) / 100 AS uptime
FROM display_span_availability
GROUP BY ALL
