-- uses: timed_telemetry, timed_processes
SELECT DISTINCT process.seq AS process_seq, machine.seq AS telemetry_seq, minute_ts, machine.id_display, pid, nome,
    cpu_percentual, 100 * memoria / nullif(ram_total, 0) AS ram_share_pct
FROM timed_processes AS process JOIN timed_telemetry AS machine USING (mac, ip, minute_ts)
WHERE abs(epoch_us(process.received_at) - epoch_us(process.captured_at)) <= 600e6
    AND abs(epoch_us(machine.received_at) - epoch_us(machine.captured_at)) <= 600e6
