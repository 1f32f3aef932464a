WITH RECURSIVE pairs AS (
    SELECT DISTINCT id_display, nullif(regexp_replace(upper(mac), '[: -]', '', 'g'), '') AS mac
    FROM (SELECT id_display, mac FROM raw_telemetry UNION SELECT id_display, mac_addres FROM displays)
    WHERE id_display IS NOT NULL
), reach AS (
    SELECT DISTINCT id_display, id_display AS linked FROM pairs
    UNION
    SELECT reach.id_display, other.id_display
    FROM reach JOIN pairs AS one ON one.id_display = reach.linked JOIN pairs AS other ON other.mac = one.mac
)
SELECT reach.id_display, min(linked) AS group_id, count(DISTINCT linked) AS group_displays,
    count(DISTINCT mac) AS group_macs
FROM reach JOIN pairs ON pairs.id_display = reach.linked
GROUP BY ALL
