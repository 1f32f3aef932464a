SELECT mac, count(DISTINCT seq) AS captures, count(DISTINCT id_display) AS claimed_displays,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    (SELECT min(displays.id_display) FROM displays
     WHERE regexp_replace(upper(mac_addres), '[: -]', '', 'g') = regexp_replace(upper(mac), '[: -]', '', 'g'))
        AS likely_display
FROM raw_telemetry
WHERE mac IS NOT NULL AND NOT EXISTS (SELECT 1 FROM displays WHERE mac_addres = mac)
GROUP BY mac
