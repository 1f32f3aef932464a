SELECT id_display, received_at AS last_received_at, received_at + INTERVAL 120 SECOND AS raised_at,
    lead(received_at) OVER (PARTITION BY id_display ORDER BY received_at) AS cleared_at
FROM (SELECT DISTINCT id_display, received_at FROM raw_telemetry WHERE id_display IS NOT NULL)
QUALIFY coalesce(cleared_at, (SELECT max(received_at) FROM raw_telemetry)) > raised_at
