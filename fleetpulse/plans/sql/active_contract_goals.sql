-- uses: accepted_telemetry
SELECT id_empresa, report_date, count(id_contrato) OVER company_day AS active_contracts, id_contrato,
    coalesce(meta_disponibilidade, 95) AS goal, coalesce(sla, 45) AS sla_min
FROM (SELECT DISTINCT id_empresa, report_date FROM accepted_telemetry)
LEFT JOIN service_contracts
    ON fk_empresa = id_empresa AND report_date + INTERVAL 12 HOUR BETWEEN periodo_inicial AND periodo_final
WINDOW company_day AS (PARTITION BY id_empresa, report_date)
QUALIFY row_number() OVER (company_day ORDER BY ultima_referencia DESC NULLS LAST, id_contrato DESC) = 1
