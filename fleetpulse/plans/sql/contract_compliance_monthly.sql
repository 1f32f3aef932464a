-- uses: company_daily_kpis, active_contract_goals
WITH judged AS (
    SELECT id_empresa, report_date, date_trunc('month', report_date)::DATE AS month_start, uptime, uptime < goal AS missed
    FROM company_daily_kpis JOIN active_contract_goals USING (id_empresa, report_date)
), per_month AS (
    SELECT id_empresa, month_start, count(*) AS reported_days, count(*) FILTER (missed) AS missed_days,
        avg(uptime) AS mean_uptime, first(report_date ORDER BY uptime, report_date) AS worst_date,
        list(if(missed, day(report_date), 0)) AS misses
    FROM judged
    GROUP BY ALL
)
-- The month is spelled out with one mark per day; the longest word is the longest run of misses.
SELECT * EXCLUDE (misses), list_max([
        length(word) FOR word IN
        string_split(array_to_string([if(list_contains(misses, n), 'x', ' ') FOR n IN range(1, 32)], ''), ' ')
    ]) AS longest_miss_days
FROM per_month
