SELECT host, reading_id, ts, disk_pct, mem_pct, loadavg, cluster_status
FROM host_readings
QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, reading_id DESC) = 1
