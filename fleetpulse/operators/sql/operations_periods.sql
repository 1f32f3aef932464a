SELECT * FROM (VALUES ('semanal', 7), ('duas_semanas', 14), ('mensal', 30)) AS periods(period_name, days)
