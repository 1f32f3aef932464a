-- uses: operations_report, operations_risk
SELECT period_name, printf('%+d pts vs %d dias atrás', score_change, days) AS score_label,
    printf(if(goal_delta < 0, '▼ %s%% abaixo da meta', '▲ %s%% acima da meta'), abs(goal_delta)::VARCHAR) AS goal_label,
    printf('%dh %02dmin', downtime_min // 60, downtime_min % 60) AS downtime_label,
    printf('%dh %02dmin', projected_downtime_min // 60, projected_downtime_min % 60) AS projection_label,
    printf('%s %dh que no período anterior', if(downtime_min > previous_downtime_min, '▲', '▼'),
        abs(floor((downtime_min - previous_downtime_min) / 60))::BIGINT) AS change_label,
    coalesce('Em ' || days_to_breach || ' dias no ritmo atual', 'Sem risco no período') AS breach_label
FROM operations_report
JOIN operations_risk USING (period_name)
JOIN (SELECT period_name, days, previous_downtime_min FROM fleet_standing) USING (period_name)
