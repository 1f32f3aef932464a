-- uses: upload_files
WITH expectations(kind, expected) AS (
    VALUES ('dados', [
        'data_hora', 'id_empresa', 'id_display', 'id_zona', 'total_disco', 'disco_usado', 'disco_livre',
        'disco_percentual', 'processador_nome', 'nucleos_fiscos', 'nucleos_totais', 'frequencia_max',
        'frequencia_atual', 'cpu_percentual', 'ram_total', 'ram_disponivel', 'ram_percentual', 'upload', 'download',
        'errin', 'dropin', 'mtu', 'latencia', 'conn_established', 'conn_listen', 'conn_time_wait', 'conn_close_wait',
        'conn_syn_sent', 'mac', 'ip', 'boot_time', 'temperatura_atual', 'temperatura_alta', 'temperatura_critica'
    ]), ('processos', [
        'data_hora', 'id_empresa', 'id_display', 'id_zona', 'pid', 'usuario', 'nome', 'memoria', 'uso_cpu', 'mac', 'ip'
    ])
)
SELECT object_key, kind, file_date, ends_with(base_name, '.csv') AS is_csv,
    kind <> 'other' AND file_date IS NOT NULL AS selected, greatest(len(file_lines) - 1, 0) AS data_lines,
    if(judged, list_sort([label FOR label IN expected IF NOT list_contains(header, label)]), NULL) AS missing_columns,
    if(judged, list_sort(list_distinct([label FOR label IN header IF NOT list_contains(expected, label)])), NULL)
        AS unknown_columns,
    if(judged, places <> list_sort(places), NULL) AS reordered
FROM (
    SELECT *, expected IS NOT NULL AND header IS NOT NULL AS judged,
        [list_position(header, label) FOR label IN expected IF list_contains(header, label)] AS places
    FROM upload_files LEFT JOIN expectations USING (kind)
)
