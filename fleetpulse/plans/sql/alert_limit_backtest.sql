-- uses: reported_values, series_outages
WITH candidates AS (
    SELECT * REPLACE (coalesce(metric_value > limit_value, false) AS above)
    FROM (SELECT *, unnest(range(1, 101))::INT AS limit_value FROM reported_values)
), raised AS (
    SELECT * FROM candidates
    QUALIFY above AND NOT lag(above, 1, false)
        OVER (PARTITION BY id_empresa, id_zona, id_display, report_date, metric, limit_value ORDER BY minute_ts)
), counted AS (
    SELECT a.id_empresa, metric, limit_value, count(DISTINCT seq) AS alerts,
        count(DISTINCT seq) FILTER (started_at IS NOT NULL) AS useful,
        count(DISTINCT (o.id_zona, o.id_display, started_at)) FILTER (started_at IS NOT NULL) AS warned
    FROM raised a LEFT JOIN series_outages o
        ON a.id_empresa = o.id_empresa AND a.id_zona = o.id_zona AND a.id_display = o.id_display
        AND date_diff('minute', minute_ts, started_at) BETWEEN 1 AND 15
    GROUP BY ALL
), scored AS (
    SELECT id_empresa, metric, limit_value, coalesce(alerts, 0) AS alerts, coalesce(useful, 0) AS useful_alerts,
        coalesce(outages, 0) AS outages, coalesce(warned, 0) AS warned_outages,
        if(useful > 0, 2 * useful * warned / (useful * outages + warned * alerts), 0) AS f1
    FROM (SELECT DISTINCT id_empresa, metric, limit_value FROM candidates)
    LEFT JOIN counted USING (id_empresa, metric, limit_value)
    LEFT JOIN (SELECT id_empresa, count(*) AS outages FROM series_outages GROUP BY ALL) USING (id_empresa)
)
SELECT *, f1 > 0 AND row_number() OVER (PARTITION BY id_empresa, metric ORDER BY f1 DESC, limit_value DESC) = 1
    AS recommended
FROM scored
