-- uses: series_outages
SELECT *, (row_number() OVER (PARTITION BY id_empresa, id_zona, id_display ORDER BY started_at))::INT AS outage_no
FROM series_outages
