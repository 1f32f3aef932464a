-- uses: timed_telemetry
SELECT *,
    round_even(total_disco * 100 / 2 ** 30, 0) / 100 AS total_disco_gb,
    round_even(disco_usado * 100 / 2 ** 30, 0) / 100 AS disco_usado_gb,
    round_even(disco_livre * 100 / 2 ** 30, 0) / 100 AS disco_livre_gb,
    round_even(frequencia_max / 10, 0) / 100 AS frequencia_max_ghz,
    round_even(frequencia_atual / 10, 0) / 100 AS frequencia_atual_ghz,
    round_even(ram_total * 100 / 2 ** 30, 0) / 100 AS ram_total_gb,
    round_even(ram_disponivel * 100 / 2 ** 30, 0) / 100 AS ram_disponivel_gb,
    round_even(upload * 100 / 2 ** 20, 0) / 100 AS upload_mb,
    round_even(download * 100 / 2 ** 20, 0) / 100 AS download_mb
FROM timed_telemetry
WHERE id_empresa IS NOT NULL AND minute_ts IS NOT NULL
