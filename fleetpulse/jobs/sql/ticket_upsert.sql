-- uses: typed_tickets, newest_versions
SELECT issue_key, if(issue_key IN (SELECT issue_key FROM tickets), 'updated', 'inserted') AS outcome, versions,
    status, id_zona, created_at, resolved_at
FROM newest_versions
UNION ALL
SELECT issue_key, 'kept', 0, status, id_zona, created_at, resolved_at
FROM typed_tickets
WHERE issue_key NOT IN (SELECT issue_key FROM newest_versions)
