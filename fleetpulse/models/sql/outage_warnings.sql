-- The readings of the last fortnight, and whether an outage of their display followed within five minutes.
-- uses: series_outages
SELECT id_display, minute_ts, EXISTS (
        SELECT 1 FROM series_outages AS outage
        WHERE outage.id_display = reading.id_display AND date_diff('minute', minute_ts, started_at) BETWEEN 1 AND 5
    ) AS outage_soon
FROM minute_readings AS reading
WHERE minute_ts >= (SELECT max(minute_ts) FROM minute_readings) - INTERVAL 14 DAY
