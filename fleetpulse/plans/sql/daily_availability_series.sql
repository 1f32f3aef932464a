-- uses: period_readings
WITH points AS (
    SELECT period_name, row_number() OVER (PARTITION BY period_name ORDER BY report_date) AS point_no, report_date,
        greatest(round_even(1e4 * (possible - lost) / possible, 0), 0) AS hundredths
    FROM (
        SELECT period_name, report_date, count(DISTINCT id_display) * 1440 AS possible, sum(downtime) AS lost
        FROM period_readings
        WHERE is_current
        GROUP BY ALL
    )
), endings AS (
    SELECT *, hundredths - lag(hundredths) OVER (PARTITION BY period_name ORDER BY point_no) AS step
    FROM points
    QUALIFY point_no = max(point_no) OVER (PARTITION BY period_name) AND point_no > 1
)
SELECT period_name, point_no::INT AS point_no, report_date, hundredths / 100 AS availability, false AS projected FROM points
UNION ALL
SELECT period_name, (point_no + k)::INT, NULL, least(greatest(hundredths + k * step, 0), 1e4) / 100, true
FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM endings)
