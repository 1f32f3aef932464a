-- uses: timed_processes
SELECT seq, report_date, minute_ts, id_empresa, id_display, id_zona, pid, usuario, nome, memoria_mb, uso_cpu, mac, ip
FROM timed_processes
WHERE id_empresa IS NOT NULL
