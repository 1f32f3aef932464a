-- The lines of dated uploads that have all their fields and a valid time, as maps from name to text.
-- uses: upload_files
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM (
        SELECT object_key, kind, file_date, header, unnest(file_lines[2:]) AS line,
            generate_subscripts(file_lines[2:], 1) AS line_no
        FROM upload_files
        WHERE file_date IS NOT NULL
    )
), mapped AS (
    SELECT object_key, line_no, kind, file_date,
        map(header, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN fields]) AS cell
    FROM split
    WHERE len(fields) = len(header)
)
SELECT *, date_trunc('minute', try_strptime(cell['data_hora'], '%d-%m-%Y %H:%M:%S')) AS minute_ts
FROM mapped
WHERE strftime(try_strptime(cell['data_hora'], '%d-%m-%Y %H:%M:%S'), '%d-%m-%Y %H:%M:%S') = cell['data_hora']
    AND cell['id_empresa'] IS NOT NULL
    AND len([
        label FOR label IN [
            'id_empresa', 'id_display', 'id_zona', 'total_disco', 'disco_usado', 'disco_livre', 'nucleos_fiscos',
            'nucleos_totais', 'upload', 'download', 'errin', 'dropin', 'mtu', 'conn_established', 'conn_listen',
            'conn_time_wait', 'conn_close_wait', 'conn_syn_sent', 'pid', 'memoria'
        ] IF NOT regexp_full_match(cell[label], '[+-]?\d+ *')
    ]) = 0
    AND len([
        label FOR label IN [
            'disco_percentual', 'frequencia_max', 'frequencia_atual', 'cpu_percentual', 'ram_total', 'ram_disponivel',
            'ram_percentual', 'latencia', 'temperatura_atual', 'temperatura_alta', 'temperatura_critica', 'uso_cpu'
        ] IF cell[label] IS NOT NULL AND try_cast(cell[label] AS DOUBLE) IS NULL
    ]) = 0
