SELECT issue_key, issue_fields.status.name AS status, issue_fields.resolutiondate AS resolution_text,
    try_cast(regexp_extract(issue_fields.description, '(?i)Zona:\s*(\d+)', 1) AS BIGINT) AS id_zona,
    times[1] AS created_at, times[2] AS resolved_at, epoch_ms(times[2]) - epoch_ms(times[1]) AS repair_ms
FROM (
    SELECT *, [
        if(regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}'),
            make_timestamp(epoch_us(try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%g%z'))), NULL)
        FOR stamp IN [issue_fields.created, issue_fields.resolutiondate]
    ] AS times
    FROM tickets
)
