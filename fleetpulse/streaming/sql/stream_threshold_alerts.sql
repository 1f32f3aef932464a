-- uses: reported_values
WITH in_order AS (
    SELECT * FROM reported_values
    QUALIFY minute_ts = max(minute_ts) OVER (PARTITION BY id_display, metric ORDER BY seq)
)
SELECT id_display, metric, minute_ts AS raised_at, id_empresa, id_zona, metric_value
FROM in_order
QUALIFY above AND NOT lag(above, 1, false) OVER (PARTITION BY id_display, metric ORDER BY seq)
