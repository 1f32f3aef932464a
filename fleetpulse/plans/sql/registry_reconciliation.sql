-- uses: display_latest_state
SELECT coalesce(displays.id_display, latest.id_display) AS id_display,
    fk_empresa AS registered_company, mac_addres AS registered_mac,
    id_empresa AS reported_company, mac AS reported_mac, minute_ts AS last_minute,
    CASE WHEN displays.id_display IS NULL THEN 'unregistered'
        WHEN latest.id_display IS NULL THEN 'never_reported'
        WHEN fk_empresa IS DISTINCT FROM id_empresa THEN 'company_differs'
        WHEN mac_addres IS DISTINCT FROM mac THEN 'mac_differs'
        ELSE 'ok' END AS finding
FROM displays FULL JOIN display_latest_state AS latest ON displays.id_display = latest.id_display
