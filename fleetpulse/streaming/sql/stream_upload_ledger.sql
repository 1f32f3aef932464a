-- uses: upload_records
WITH outcomes AS (
    SELECT object_key, kind, file_date, greatest(len(file_lines) - 1, 0) AS data_lines,
        first(object_key) OVER (PARTITION BY kind, file_date, content ORDER BY uploaded_at, object_key) AS earliest,
        CASE WHEN kind = 'other' OR file_date IS NULL THEN 'ignored'
            WHEN earliest <> object_key THEN 'duplicate' ELSE 'loaded' END AS outcome
    FROM upload_files JOIN raw_files USING (object_key)
)
SELECT v.object_key, v.kind, v.file_date, outcome, if(outcome = 'duplicate', earliest, NULL) AS duplicate_of,
    count(line_no) AS trusted_rows, if(outcome = 'loaded', data_lines - count(line_no), 0) AS rejected_lines,
    list_sort(list_distinct(list(minute_ts::DATE))) AS capture_dates
FROM outcomes v LEFT JOIN upload_records r ON v.object_key = r.object_key AND outcome = 'loaded'
GROUP BY v.object_key, v.kind, v.file_date, outcome, earliest, data_lines
