-- uses: polled_issues
SELECT page_id, issue_no, fetched_at, issue_key, id_zona, created_at, resolved_at FROM polled_issues
