-- uses: uploaded_telemetry
SELECT * EXCLUDE (object_key, line_no) FROM uploaded_telemetry
