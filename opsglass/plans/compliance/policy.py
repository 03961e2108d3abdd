"""Desired-state rules for hosts, and the default baseline and hardening policies."""

import json
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class FileRule:
    """Expected attributes of a path. Attributes set to None are skipped; optional paths may be absent."""

    path: str
    kind: str | None = None
    mode: str | None = None
    owner: str | None = None
    grp: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class SettingRule:
    """A setting constraint: an exact string match (`equals`) or an integer upper bound (`at_most`)."""

    name: str
    equals: str | None = None
    at_most: int | None = None

    def __post_init__(self) -> None:
        if (self.equals is None) == (self.at_most is None):
            raise ValueError(f"the rule for {self.name} needs either equals or at_most")


@dataclass(frozen=True)
class Policy:
    """Required and banned packages, services that must be active and enabled, and file and setting rules."""

    required_packages: tuple[str, ...] = ()
    banned_packages: tuple[str, ...] = ()
    services: tuple[str, ...] = ()
    files: tuple[FileRule, ...] = ()
    settings: tuple[SettingRule, ...] = ()

    def __add__(self, other: "Policy") -> "Policy":
        """Merge two policies, deduplicating their rules."""
        merged_rules = [
            getattr(self, field.name) + getattr(other, field.name)
            for field in fields(self)
        ]
        return Policy(*[tuple(dict.fromkeys(rules)) for rules in merged_rules])

    @classmethod
    def parse(cls, path: str) -> "Policy":
        """Read a JSON file whose keys are the fields of this class and of its rules."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config["files"] = [FileRule(**rule) for rule in config.get("files", [])]
        config["settings"] = [
            SettingRule(**rule) for rule in config.get("settings", [])
        ]
        return cls(
            **{name: tuple(dict.fromkeys(rules)) for name, rules in config.items()}
        )


# Minimum configuration required before a server can serve traffic.
BASELINE = Policy(
    required_packages=(
        "curl",
        "wget",
        "git",
        "jq",
        "htop",
        "net-tools",
        "sysstat",
        "unzip",
    ),
    services=("docker", "apache2"),
    files=(
        FileRule("/opt/sre/monitoring", "directory", "0755", "root", "root"),
        FileRule(
            "/opt/sre/monitoring/morning_check.sh", "file", "0755", "root", "root"
        ),
        FileRule("/etc/sre-baseline", "file", "0644"),
    ),
    settings=(
        SettingRule("timezone", equals="Africa/Nairobi"),
        SettingRule("agent_system", equals="true"),
        SettingRule("agent_shell", equals="/bin/false"),
        SettingRule("baseline_version", equals="1.0"),
        SettingRule("apt_cache_age_s", at_most=3600),
    ),
)

# Security hardening: no cleartext remote shells, and restrictive permissions on sensitive files.
HARDENING = Policy(
    banned_packages=("telnet", "rsh-client"),
    files=(
        FileRule("/var/log/sre-audit", "directory", "0750", "root", "adm"),
        FileRule("/etc/passwd", "file", "0644", "root", "root"),
        FileRule("/etc/shadow", "file", "0640", "root", "shadow"),
        FileRule("/etc/ssh/sshd_config", "file", "0600", "root", "root", optional=True),
        FileRule("/etc/sre-security-hardening", "file", "0644"),
    ),
    settings=(SettingRule("hardening_version", equals="1.0"),),
)

FULL_POLICY = BASELINE + HARDENING
