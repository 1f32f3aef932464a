-- uses: newest_versions
SELECT id_zona, count(*) - count(resolved_at) AS open_tickets, count(resolved_at) AS closed_tickets,
    count(*) FILTER (repair <= 45) AS within_sla, avg(repair) AS mttr_min
FROM (SELECT *, (epoch_ms(resolved_at) - epoch_ms(created_at)) / 60000 AS repair FROM newest_versions)
GROUP BY id_zona
