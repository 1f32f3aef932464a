-- uses: accepted_telemetry
SELECT *, string_split(boot_time, ',')[1:2] AS boot_mark
FROM accepted_telemetry
WHERE id_zona IS NOT NULL AND id_display IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_display, minute_ts ORDER BY seq) = 1
