SELECT DISTINCT line_id, host, log_type, ingest_ts, message FROM raw_logs
