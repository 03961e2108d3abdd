"""Generate small, seeded input tables with many ties, duplicates, nulls and boundary values.

All names, addresses and log lines are synthetic, and many are intentionally malformed.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from opsglass.plans.compliance.findings import FILE_ATTRIBUTES
from opsglass.plans.compliance.policy import FULL_POLICY
from tests.building import INF, NAN, at

HOSTS = ["web-1", "web-1", "web-1", "WEB-1", "db 2", "é-3", ""]
IPS = [
    *["10.0.0.1"] * 4,
    *[
        "010.000.000.002",
        "172.15.255.255",
        "172.16.0.0",
        "172.31.255.255",
        "172.32.0.0",
        "192.168.1.50",
    ],
    *[
        "203.0.113.7",
        "0.0.0.0",
        "255.255.255.255",
        "256.1.1.1",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0",
        "::1",
    ],
    *["１0.0.0.1", "", None],
]
ENDPOINTS = [
    "/login",
    "/login",
    "/pay",
    "/pay/",
    "/Pay",
    "/open",
    "/closed",
    "/ping",
    "",
    "/é",
    "/😀",
    "/\uffff",
    None,
]
METHODS = ["GET", "POST", "POST", "post", "PUT", "", None]
ACCOUNTS = ["A1", "A1", "A1", "a1", "A1 ", "A2", "A3", "", None]
TEXTS = [
    *[
        "all is well",
        "disk 7 failed",
        "FAILED login",
        "done with 0 errors",
        "Error:\twill retry  in 5s (ignored)",
    ],
    *[
        "ERROR x1 \r y",
        "Failed\u2028to start",
        "fine\nerror on the next line",
        "",
        " 通知 error ",
        "cost $1 \\ failed",
    ],
]
SYSLOG_TIMES = [
    *[
        "2026-03-03T02:59:59.9999999",
        "2026-03-03 03:00",
        "2026-03-03T0300Z",
        "2026-03-03T000001,5-0130",
    ],
    *[
        "2026-03-02T23:59:30+00:00",
        "2026-02-30T10:00:00Z",
        "2026-03-03T24:00:00",
        "2026-03-03T10:00:60Z",
    ],
    *[
        "2026-03-03T10:00:00+19:00",
        "2026-03-03T10:00:00+99:00",
        "1969-12-31T23:59:59.5Z",
        "Mar  3 10:00:05",
    ],
]
APACHE_TIMES = [
    *[
        "Tue Mar 03 02:59:59.123456789 2026",
        "Friday March 3 3:00:00,5 26",
        "Mon Feb 29 10:00:00 2026",
    ],
    *[
        "Thu Feb 29 10:00:00 24",
        "Tue Mar 00 10:00:00 2026",
        "Tue Mar 03 25:00:00 2026",
        "Tue 03 Mar 2026",
    ],
]
SAMPLE_LINES = [
    *[
        "# HELP up 1",
        "",
        " ",
        "<html>",
        "up",
        "up 1 ",
        " up 1",
        "up\t1",
        "up 1\r",
        "up Inf",
        "up 1d",
        "up{,} 1",
    ],
    *[
        'twice{a="1",a="2"} 1',
        'cut{a="',
        "bare{a=1} 1",
        "up{} NaN",
        "up  -1.5e3  17",
        "load .5",
        "load +Inf",
    ],
    *['note{a1="x",a="y, \\"z\\" {}",B="\\\\n\\n",} 1', 'note{e=""} -Inf'],
]


class EdgeCaseTableGenerator:
    """Generate random edge-case rows for each input table."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        """Return the rows of every table, keyed by table name."""
        return {
            "access_logs": self.resent([self.request() for _ in range(500)]),
            "raw_logs": self.redelivered("line_id", [self.line() for _ in range(400)]),
            "json_payloads": [self.payload() for _ in range(300)],
            "api_logs": self.resent([self.call() for _ in range(300)]),
            "bank_transactions": self.resent([self.transaction() for _ in range(400)]),
            "bank_customers": self.resent([self.customer() for _ in range(12)]),
            "host_readings": self.redelivered(
                "reading_id", [self.reading() for _ in range(250)]
            ),
            "container_probes": self.redelivered(
                "probe_id", [self.probe() for _ in range(300)]
            ),
            "metric_scrapes": self.redelivered(
                "scrape_id", [self.scrape() for _ in range(120)]
            ),
            "fleet_hosts": [
                self.host(name)
                for name in [*sorted(set(HOSTS))[1:], *map(str, range(30))]
            ],
            "ip_ranges": [self.ip_range() for _ in range(40)],
            "endpoint_rules": [
                {
                    "endpoint": "/login",
                    "flow": "login",
                    "allowed_methods": ["POST", None],
                },
                {
                    "endpoint": "/pay",
                    "flow": "transfer",
                    "allowed_methods": ["POST", "GET"],
                },
                {"endpoint": "/open", "flow": "other", "allowed_methods": None},
                {"endpoint": "/closed", "flow": "transfer", "allowed_methods": []},
                {"endpoint": "/ping", "flow": None, "allowed_methods": ["GET"]},
                {"endpoint": "/unused", "flow": "unused", "allowed_methods": ["GET"]},
            ],
        }

    def resent(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def redelivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        return self.resent(
            [{**row, id_column: index - 5} for index, row in enumerate(rows)]
        )

    def some(self, entries: list) -> list | None:
        """Return a shuffled sample of most entries, possibly with a null added, or occasionally [] or None."""
        sampled = [
            entry for entry in entries if self.random.random() < 0.85
        ] + self.pick([[], [], [None]])
        self.random.shuffle(sampled)
        return self.pick([sampled] * 8 + [[], None])

    def time(self) -> datetime:
        """Return a timestamp within a microsecond of a minute boundary, near midnight on one of three days."""
        minutes = self.pick(
            [-61, -30, -10, -6, -5, -2, -1, 0, 1, 2, 5, 10, 15, 25, 30, 60, 301]
        )
        return at(
            days=self.pick([1, 1, 1, 4, 7]),
            minutes=minutes,
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def maybe_time(self) -> datetime | None:
        return self.pick([self.time()] * 12 + [None])

    def request(self) -> dict:
        return {
            "ts": self.maybe_time(),
            "host": self.pick([*HOSTS, None, None]),
            "ip": self.pick(IPS),
            "method": self.pick(METHODS),
            "endpoint": self.pick(ENDPOINTS),
            "status": self.pick([200, 399, 400, 499, 500, 599, 600, None]),
            "response_ms": self.pick([-1, 0, 20, 500, 501, 70_000, 2**31 - 1, None]),
            "bytes": self.pick([0, 2**40, None]),
            "is_error": self.pick([True, False, False, None]),
            "ingest_ts": self.time(),
        }

    def call(self) -> dict:
        request = self.request()
        return {
            **request,
            "status_code": request["status"],
            "ip_address": request["ip"],
            "created_at": request["ts"],
        }

    def line(self) -> dict:
        text = self.pick(TEXTS)
        pid = self.pick(["7", "812", "007", "9" * 25])
        program = self.pick(
            [f"cron[{pid}]", f"ledger_d[{pid}]", "kernel", "name-with-hyphen"]
        )
        module_level = self.pick(
            ["core:error", "ssl:crit", ":error", "a:b:warn", "core:emerg", "core:Error"]
        )
        thread = self.pick([":tid 140234567890123"] * 5 + [""])
        syslog = f"{self.pick(['', '', '<30>', 'x' + chr(10)])}{self.pick(SYSLOG_TIMES)} web-1.lan {program}: {text}"
        apache = (
            f"[{self.pick(APACHE_TIMES)}] [{module_level}] [pid {pid}{thread}] {text}"
        )
        log_type, message = self.pick(
            [("syslog", syslog), ("apache_error", apache)] * 6
            + [
                ("syslog", apache),
                ("apache_error", text),
                ("Syslog", syslog),
                ("syslog-old", syslog),
            ]
            + [("a/b=c%", text), ("007", text), ("", syslog), (None, apache)]
        )
        label = self.pick(["real", "noise", "unsure", None])
        return {
            "host": self.pick(HOSTS),
            "log_type": log_type,
            "ingest_ts": self.time(),
            "message": message,
            "triage_label": label,
        }

    def payload(self) -> dict:
        numbers = [200, 404, 500, -1, 0, None] * 4 + [
            2**31,
            2**63,
            1.0,
            1.5,
            "200",
            True,
            [1],
        ]
        timestamps = [
            "2026-03-03T10:00:00",
            "2026-03-03T10:00:00.5Z",
            "2026-03-03T01:00:00.123456+03:00",
        ] * 6
        timestamps += [
            "2026-03-03T10:00:00-00:30",
            "2026-03-03T10:00:00\n",
            *SYSLOG_TIMES[:4],
            *SYSLOG_TIMES[5:8],
            5,
            None,
        ]
        line = self.line()
        channel = self.pick(["requests", "requests", "logs", "Logs"])
        fields = {
            "timestamp": self.pick(timestamps),
            "ip": self.pick([*IPS, 7]),
            "method": self.pick([*METHODS, ["GET"]]),
            "endpoint": self.pick([*ENDPOINTS, {"path": "/"}]),
            **{
                name: self.pick(numbers)
                for name in ("status", "response_ms", "bytes", "Status")
            },
            "is_error": self.pick([True, False, "yes"]),
            "nested": {"status": "beta", "message": "inner"},
            "log_type": self.pick([line["log_type"]] * 6 + [3]),
            "message": self.pick([line["message"]] * 6 + [{"text": "x"}]),
        }
        sampled_fields = [
            field for field in self.some(list(fields.items())) or [] if field
        ]
        body = json.dumps(
            dict(sampled_fields),
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        )
        invalid_bodies = [
            body[:-1],
            f"{body} junk",
            body + body,
            f"{body},{body}",
            f"[{body}]",
            "{'a': 1}",
            "null",
            "42",
            "",
        ]
        body = self.pick([body, f" {body}\n"] * 12 + invalid_bodies)
        return {
            "channel": channel,
            "host": line["host"],
            "ingest_ts": line["ingest_ts"],
            "body": body,
        }

    def transaction(self) -> dict:
        return {
            "account_number": self.pick(ACCOUNTS),
            "transaction_type": self.pick(
                ["transfer", "transfer", "transfer", "refund", None]
            ),
            "amount": self.pick(
                [Decimal("10.50")] * 4 + [Decimal("-3.00"), Decimal("9" * 16), None]
            ),
            "status": self.pick(
                ["failed", "completed"] * 3 + ["FAILED", "failed ", "pending", None]
            ),
            "error_message": self.pick(['said "no",\ntwice', "", None]),
            "created_at": self.maybe_time(),
        }

    def customer(self) -> dict:
        name = self.pick(["Ana O'Test", " zoë ", None])
        balance = self.pick([Decimal("-1.00"), None])
        return {
            "full_name": name,
            "account_number": self.pick([*ACCOUNTS, "unused"]),
            "balance": balance,
        }

    def reading(self) -> dict:
        percentages = [
            0.05,
            12.25,
            70.0,
            70.04,
            75.0,
            75.1,
            85.0,
            85.1,
            90.0,
            90.4,
            99.9,
            1234.5,
            NAN,
            INF,
            None,
        ]
        processes = [
            {
                "pid": pid,
                "name": self.pick(["java", "Java", "", None]),
                "memory_percent": self.pick([0.05, 12.25, NAN, None]),
            }
            for pid in range(3)
        ]
        services = [
            {
                "service": name,
                "probe_rc": self.pick([0, 0, 3, 3, -1, None]),
                "restart_rc": self.pick([0, 1, None]),
                "restart_stderr": self.pick(["no\nsuch {unit}", "", None]),
            }
            for name in ("docker", "docker", "filebeat", "apache2", "Docker", None)
        ]
        containers = [
            {
                "container": name,
                "running": self.pick([True, False, None]),
                "health": self.pick(["healthy", "starting", None]),
            }
            for name in ("elasticsearch", "elasticsearch", "kibana", "logstash")
        ]
        return {
            "host": self.pick(HOSTS * 4 + [f"spare-{index}" for index in range(20)]),
            "ts": self.time(),
            "ingest_ts": self.time(),
            "disk_pct": self.pick(percentages),
            "mem_pct": self.pick(percentages),
            "mem_used": self.pick([745, 754, 755, 756, 904, 905, 906, None]),
            "mem_total": self.pick([1000] * 5 + [0, None]),
            "loadavg": self.pick(
                [
                    "0.28 0.25 1/202",
                    " \t1.5\t2",
                    "3",
                    "1d 2",
                    "NaN",
                    "unreadable",
                    "",
                    None,
                ]
            ),
            "cluster_status": self.pick(
                ["green", "green", "yellow", "red", "GREEN", "", None]
            ),
            "cluster_error": self.pick(["refused", None]),
            "processes": self.some(processes),
            "services": self.some(services),
            "containers": self.some(containers),
        }

    def probe(self) -> dict:
        return {
            "host": self.pick(HOSTS),
            "container": self.pick(["search", "Search"]),
            "ts": self.time(),
            "exit_code": self.pick([0, 0, 1, 1, None]),
            "duration_s": self.pick([0.1, 5.0, 5.001, NAN, None]),
        }

    def scrape(self) -> dict:
        def random_count() -> str:
            return self.pick([str(self.random.randrange(50))] * 12 + ["NaN"])

        buckets = [
            f'http_request_duration_seconds_bucket{{le="{bound}",handler="{handler}"}} {random_count()}'
            for handler, bounds in [
                ("/a", ["0.1", "1", "1.0", "+Inf", "x"]),
                ('/\\"b', ["+Inf"]),
                ("/c", ["5"]),
            ]
            for bound in bounds
        ]
        cpu_labels = [
            'mode="idle",cpu="0"',
            'cpu="0",mode="idle",',
            'cpu="0",mode="user"',
        ]
        counters = [
            f"node_cpu_seconds_total{{{labels}}} {random_count()}"
            for labels in cpu_labels
        ]
        counters += [
            f"bytes_total {random_count()}",
            f'gauge{{of="x_total"}} {random_count()}',
            f"x_total_seen {random_count()}",
        ]
        lines = self.some(buckets + counters + SAMPLE_LINES)
        offset = timedelta(
            seconds=15 * self.random.randrange(-2, 123, 2),
            microseconds=self.pick([0, 0, 1, -1]),
        )
        return {
            "instance": self.pick(["a:1", "a:1", "a:1", "b:1", "unlisted:1"]),
            "ts": at(days=7, minutes=-30) + offset,
            "body": None if lines is None else "\n".join(filter(None, lines)),
        }

    def host(self, name: str) -> dict:
        def maybe_add_drift(value):
            return self.pick([value] * 12 + [f"{value} ", None])

        targets = [
            {
                "job": self.pick(["node", "Node", None]),
                "instance": self.pick(["a:1", "b:1", "dead:1", None]),
            }
            for _ in range(self.pick([0, 0, 1]))
        ]
        files = [
            {
                "path": rule.path,
                **{
                    key: maybe_add_drift(getattr(rule, key) or "any")
                    for key in FILE_ATTRIBUTES
                },
            }
            for rule in FULL_POLICY.files + FULL_POLICY.files[:4]
        ]
        ages = [
            "0",
            "3600",
            "3601",
            "0" * 30 + "1",
            "9" * 30,
            "-1",
            "+1",
            " 1",
            "1\n",
            "old",
        ]
        settings = [
            {
                "name": rule.name,
                "value": maybe_add_drift(rule.equals or self.pick(ages)),
            }
            for rule in FULL_POLICY.settings + FULL_POLICY.settings[:2]
        ]
        services = [
            {
                "service": service,
                "active": self.pick([True, True, False, None]),
                "enabled": self.pick([True, True, None]),
            }
            for service in ("docker", "docker", "apache2")
        ]
        return {
            "host": name,
            "host_group": self.pick(["web", "db", None]),
            "targets": self.some(targets),
            "gathered_ts": self.maybe_time(),
            "os": self.pick(["Testix 1", None]),
            "uptime_s": self.pick([90_061, None]),
            "packages": self.some(
                [
                    *FULL_POLICY.required_packages,
                    "Curl",
                    "git",
                    self.pick(["telnet", "telnet-x"]),
                ]
            ),
            "files": self.some(files),
            "services": self.some(services),
            "settings": self.some(settings),
        }

    def ip_range(self) -> dict:
        base_addr = self.pick(
            [0, 10 << 24, (172 << 24) + (16 << 16), (203 << 24) + (113 << 8), 2**32 - 1]
        )
        first_addr = base_addr + self.pick([-70_000, -1, 0, 1, 2, 7])
        last_addr = first_addr + self.pick([-1, 0, 1, 1, 255, 70_000, 2**22])
        owner = self.pick(["X", "Y", None])
        country = self.pick(["XA", None])
        return {
            "first_addr": first_addr,
            "last_addr": last_addr,
            "owner": owner,
            "country": country,
        }
