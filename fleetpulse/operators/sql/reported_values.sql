-- Each reading once per alert metric, with infinite values as the agent sent them.
-- uses: metric_values
SELECT * EXCLUDE (reported) REPLACE (reported AS metric_value, coalesce(reported > ceiling, false) AS above)
FROM metric_values JOIN (
    SELECT DISTINCT seq, unnest(['cpu', 'ram', 'disco', 'latencia']) AS metric,
        unnest([if(isnan(x), NULL, x) FOR x IN [cpu_percentual, ram_percentual, disco_percentual, latencia]]) AS reported
    FROM raw_telemetry
) USING (seq, metric)
