-- Every issue on a usable tracker page.
WITH pages AS (
    SELECT page_id, fetched_at, if(json_valid(body), body, NULL)::JSON AS answer FROM ticket_pages WHERE http_status = 200
), issues AS (
    SELECT page_id, fetched_at, unnest(listed) AS issue, generate_subscripts(listed, 1)::INT AS issue_no
    FROM (SELECT *, json_extract(answer, '$.issues[*]') AS listed FROM pages)
)
SELECT page_id, issue_no, fetched_at, issue ->> '$.key' AS issue_key,
    coalesce(json_type(issue, '$.fields') = 'OBJECT', false) AS has_fields,
    issue ->> '$.fields.status.name' AS status,
    try_cast(regexp_extract(issue ->> '$.fields.description', '(?i)Zona:\s*(\d+)', 1) AS BIGINT) AS id_zona,
    times[1] AS created_at, times[2] AS resolved_at
FROM (
    SELECT *, [
        if(regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}'),
            make_timestamp(epoch_us(try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%g%z'))), NULL)
        FOR stamp IN [issue ->> '$.fields.created', issue ->> '$.fields.resolutiondate']
    ] AS times
    FROM issues
)
