-- uses: series_outages, typed_tickets
SELECT issue_key, ticket.id_zona, created_at, id_display, started_at AS outage_started_at, ended_at AS outage_ended_at,
    (epoch_ms(created_at) - epoch_ms(started_at)) / 60000 AS report_delay_min
FROM typed_tickets AS ticket
LEFT JOIN series_outages AS outage
    ON outage.id_zona = ticket.id_zona AND started_at BETWEEN created_at - INTERVAL 60 MINUTE AND created_at
WHERE ticket.id_zona IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY started_at DESC, id_display) = 1
