-- uses: upload_records
SELECT object_key, line_no, file_date, minute_ts,
    cell['id_empresa']::BIGINT AS id_empresa, cell['id_display']::BIGINT AS id_display,
    cell['id_zona']::BIGINT AS id_zona, cell['pid']::BIGINT AS pid, cell['usuario'] AS usuario, cell['nome'] AS nome,
    round_even(cell['memoria']::BIGINT * 100 / 2 ** 20, 0) / 100 AS memoria_mb,
    if(isfinite(cell['uso_cpu']::DOUBLE), cell['uso_cpu']::DOUBLE, NULL) AS uso_cpu, cell['mac'] AS mac, cell['ip'] AS ip
FROM upload_records
WHERE kind = 'processos'
