-- uses: series_outages
WITH lost_minutes AS (
    SELECT *, unnest(range(started_at, ended_at, INTERVAL 1 MINUTE)) AS lost FROM series_outages
), per_display AS (
    SELECT id_empresa, id_zona, id_display, lost::DATE AS report_date, count(*) AS lost_count,
        count(*) FILTER (lost = started_at) AS started
    FROM lost_minutes
    GROUP BY ALL
)
SELECT id_empresa, id_zona, report_date, sum(lost_count)::BIGINT AS downtime_min, count(*) AS displays_down,
    count(*) FILTER (lost_count = 1440) AS displays_down_all_day, sum(started)::BIGINT AS outages_started
FROM per_display
GROUP BY ALL
