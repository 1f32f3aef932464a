-- uses: series_outages
WITH marked AS (
    SELECT *,
        (SELECT count(*) FROM series_outages AS other
         WHERE other.id_zona = own.id_zona AND other.started_at <= own.started_at AND other.ended_at > own.started_at)
            AS in_progress,
        NOT EXISTS (SELECT 1 FROM series_outages AS other
         WHERE other.id_zona = own.id_zona AND other.started_at < own.started_at AND other.ended_at >= own.started_at)
            AS opens
    FROM series_outages AS own
), assigned AS (
    SELECT *, max(started_at) FILTER (opens) OVER (PARTITION BY id_zona ORDER BY started_at) AS incident FROM marked
)
SELECT id_zona, incident AS started_at, max(ended_at) AS ended_at, count(*) AS outages,
    count(DISTINCT id_display) AS displays, count(DISTINCT id_empresa) AS companies,
    sum(downtime_min)::BIGINT AS downtime_min, max(in_progress) AS peak_outages
FROM assigned
GROUP BY id_zona, incident
