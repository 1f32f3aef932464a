-- uses: polled_issues
SELECT *, count(*) OVER (PARTITION BY issue_key) AS versions
FROM polled_issues
WHERE issue_key IS NOT NULL AND has_fields
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, page_id DESC, issue_no DESC) = 1
