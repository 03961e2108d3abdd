"""Declared schemas of the input tables.

Shippers provide at-least-once delivery, so `raw_logs`, `host_readings`, `container_probes` and
`metric_scrapes` may contain exact duplicate rows; the first column is the deduplication key.
"""

SCHEMAS = {
    "access_logs": """
        request_id bigint, ts timestamp, host string, ip string, method string, endpoint string,
        status int, response_ms int, bytes bigint, is_error boolean, ingest_ts timestamp
    """,
    "raw_logs": """
        line_id bigint, host string, log_type string, ingest_ts timestamp, message string,
        triage_label string
    """,
    "json_payloads": """
        payload_id bigint, channel string, host string, ingest_ts timestamp, body string
    """,
    "api_logs": """
        endpoint string, method string, status_code int, response_ms int, ip_address string,
        created_at timestamp
    """,
    "bank_transactions": """
        id bigint, account_number string, transaction_type string, amount decimal(18,2),
        status string, error_message string, created_at timestamp
    """,
    "bank_customers": """
        id bigint, full_name string, account_number string, balance decimal(18,2)
    """,
    "host_readings": """
        reading_id bigint, host string, ts timestamp, ingest_ts timestamp,
        disk_pct double, mem_pct double, mem_used bigint, mem_total bigint, loadavg string,
        cluster_status string, cluster_error string,
        processes array<struct<pid: bigint, name: string, memory_percent: double>>,
        services array<struct<
            service: string, probe_rc: int, restart_rc: int, restart_stderr: string>>,
        containers array<struct<container: string, running: boolean, health: string>>
    """,
    "container_probes": """
        probe_id bigint, host string, container string, ts timestamp, exit_code int,
        duration_s double
    """,
    "metric_scrapes": """
        scrape_id bigint, instance string, ts timestamp, body string
    """,
    "fleet_hosts": """
        host string, host_group string, targets array<struct<job: string, instance: string>>,
        gathered_ts timestamp, os string, kernel string, uptime_s bigint, packages array<string>,
        files array<struct<path: string, kind: string, mode: string, owner: string, grp: string>>,
        services array<struct<service: string, active: boolean, enabled: boolean>>,
        settings array<struct<name: string, value: string>>
    """,
    "ip_ranges": """
        range_id bigint, first_addr bigint, last_addr bigint, owner string, country string
    """,
    "endpoint_rules": """
        endpoint string, flow string, allowed_methods array<string>
    """,
}
