-- uses: uploaded_processes
SELECT * EXCLUDE (object_key, line_no) FROM uploaded_processes
