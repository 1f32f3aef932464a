-- uses: series_outages
WITH RECURSIVE links AS (
    SELECT DISTINCT one.id_display, other.id_display AS linked
    FROM series_outages AS one JOIN series_outages AS other USING (id_zona, started_at)
), reach AS (
    SELECT id_display, linked FROM links
    UNION
    SELECT reach.id_display, links.linked FROM reach JOIN links ON links.id_display = reach.linked
), counts AS (
    SELECT id_display, count(*) AS outages, count(*) FILTER (crowd > 1) AS shared_outages
    FROM (SELECT id_display, count(*) OVER (PARTITION BY id_zona, started_at) AS crowd FROM series_outages)
    GROUP BY ALL
)
SELECT id_display, min(linked) AS group_id, count(*) AS group_displays, outages, shared_outages
FROM reach JOIN counts USING (id_display)
GROUP BY ALL
