-- uses: upload_records
SELECT object_key, line_no, file_date, minute_ts,
    cell['id_empresa']::BIGINT AS id_empresa, cell['id_display']::BIGINT AS id_display,
    cell['id_zona']::BIGINT AS id_zona,
    round_even(amount['total_disco'] * 100 / 2 ** 30, 0) / 100 AS total_disco_gb,
    round_even(amount['disco_usado'] * 100 / 2 ** 30, 0) / 100 AS disco_usado_gb,
    round_even(amount['disco_livre'] * 100 / 2 ** 30, 0) / 100 AS disco_livre_gb,
    amount['disco_percentual'] AS disco_percentual, cell['processador_nome'] AS processador_nome,
    cell['nucleos_fiscos']::BIGINT AS nucleos_fiscos, cell['nucleos_totais']::BIGINT AS nucleos_totais,
    round_even(amount['frequencia_max'] / 10, 0) / 100 AS frequencia_max_ghz,
    round_even(amount['frequencia_atual'] / 10, 0) / 100 AS frequencia_atual_ghz,
    amount['cpu_percentual'] AS cpu_percentual,
    round_even(amount['ram_total'] * 100 / 2 ** 30, 0) / 100 AS ram_total_gb,
    round_even(amount['ram_disponivel'] * 100 / 2 ** 30, 0) / 100 AS ram_disponivel_gb,
    amount['ram_percentual'] AS ram_percentual,
    round_even(amount['upload'] * 100 / 2 ** 20, 0) / 100 AS upload_mb,
    round_even(amount['download'] * 100 / 2 ** 20, 0) / 100 AS download_mb,
    cell['errin']::BIGINT AS errin, cell['dropin']::BIGINT AS dropin, cell['mtu']::BIGINT AS mtu,
    amount['latencia'] AS latencia, cell['conn_established']::BIGINT AS conn_established,
    cell['conn_listen']::BIGINT AS conn_listen, cell['conn_time_wait']::BIGINT AS conn_time_wait,
    cell['conn_close_wait']::BIGINT AS conn_close_wait, cell['conn_syn_sent']::BIGINT AS conn_syn_sent,
    cell['mac'] AS mac, cell['ip'] AS ip, cell['boot_time'] AS boot_time,
    amount['temperatura_atual'] AS temperatura_atual, amount['temperatura_alta'] AS temperatura_alta,
    amount['temperatura_critica'] AS temperatura_critica
FROM (
    SELECT *, map(map_keys(cell), [
        if(isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) FOR field IN map_values(cell)
    ]) AS amount
    FROM upload_records
    WHERE kind = 'dados'
)
