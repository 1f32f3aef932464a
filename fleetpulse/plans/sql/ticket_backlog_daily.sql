-- uses: typed_tickets
WITH used AS (
    SELECT id_zona, created_at::DATE AS opened_on,
        if(resolved_at IS NULL, NULL, greatest(created_at, resolved_at)::DATE) AS closed_on
    FROM typed_tickets
    WHERE id_zona IS NOT NULL AND created_at IS NOT NULL
), calendar AS (
    SELECT id_zona,
        unnest(generate_series(first_day, (SELECT max(greatest(opened_on, closed_on)) FROM used), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM (SELECT id_zona, min(opened_on) AS first_day FROM used GROUP BY ALL)
)
SELECT id_zona, report_date, count(*) FILTER (opened_on = report_date) AS opened,
    count(*) FILTER (closed_on = report_date) AS closed,
    count(*) FILTER (opened_on <= report_date AND coalesce(closed_on > report_date, true)) AS backlog
FROM calendar JOIN used USING (id_zona)
GROUP BY ALL
