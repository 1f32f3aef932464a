-- uses: period_readings
WITH goals AS (
    SELECT fk_empresa AS id_empresa, meta_disponibilidade
    FROM service_contracts
    WHERE (SELECT max(minute_ts) FROM minute_readings) BETWEEN periodo_inicial AND periodo_final
    QUALIFY row_number() OVER (PARTITION BY fk_empresa ORDER BY ultima_referencia DESC NULLS LAST, id_contrato DESC) = 1
), standing AS (
    -- The allowance is taken in millionths of a minute, which is a whole number.
    SELECT *, coalesce(meta_disponibilidade, 95) AS goal,
        round((100 - goal) * 1e4)::HUGEINT * displays * days * 1440 AS allowance
    FROM (SELECT period_name, days, id_empresa, sum(downtime) AS lost FROM period_readings WHERE is_current GROUP BY ALL)
    JOIN (SELECT id_empresa, count(DISTINCT id_display) AS displays FROM minute_readings GROUP BY ALL) USING (id_empresa)
    LEFT JOIN goals USING (id_empresa)
)
SELECT period_name, id_empresa, displays, goal, lost::BIGINT AS downtime_min, allowance / 1e6 AS allowed_min,
    (greatest(allowance - lost * 1000000, 0) * days // nullif(lost * 1000000, 0))::BIGINT AS days_to_breach
FROM standing
