"""Configuration for detection rules and for job sources and sinks."""

import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta

LOG_SOURCES = ("auth", "firewall", "web")
DEFAULT_TOPIC = "security-logs"
DEFAULT_TRIGGER = "10 seconds"

# SQL injection signatures, by name. They are matched against request paths, ignoring ASCII case.
INJECTION_SIGNATURES = {
    "tautology": r"'\s*or\s*'?1'?\s*=\s*'?1",
    "union_select": r"union\s+select",
    "comment": r"--",
    "drop_table": r";\s*drop\s+table",
}


@dataclass(frozen=True)
class Rules:
    """Thresholds and time limits, shared by the streaming and the batch jobs."""

    window: timedelta = timedelta(minutes=1)
    # Alert thresholds per IP and window: failed logins for brute force, distinct ports for port scans.
    brute_force_threshold: int = 10
    port_scan_threshold: int = 20
    # An alert escalates to the next severity at this multiple of its threshold.
    brute_force_escalation: int = 3
    port_scan_escalation: int = 2
    # Use fixed-memory approximate distinct counts for users and ports. Alerts near a threshold may differ.
    estimate_distinct: bool = False
    signatures: Mapping[str, str] = field(default_factory=INJECTION_SIGNATURES.copy)
    # Watermark delay for streaming windows, and how long event IDs are kept for deduplication.
    detection_delay: timedelta = timedelta(minutes=2)
    dedup_horizon: timedelta = timedelta(minutes=10)
    # Allowed lateness for sessions and sequence rules. None buffers all events until the input ends.
    lateness: timedelta | None = timedelta(minutes=10)
    # If set, events dated more than this after their arrival are routed separately so they cannot advance the watermark.
    max_clock_lead: timedelta | None = None
    freshness_limit: timedelta = timedelta(minutes=15)
    report_lookback: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if min(self.brute_force_threshold, self.port_scan_threshold) < 1:
            raise ValueError("detection thresholds must be at least 1")
        if not self.signatures:
            raise ValueError("at least one injection signature is needed")


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Messages are read from and written to `message_path` if set, otherwise Kafka."""

    lake_path: str
    checkpoint_path: str
    message_path: str | None = None
    kafka_bootstrap: str = "kafka:9092"
    kafka_topic: str = DEFAULT_TOPIC
    max_messages_per_batch: int | None = None
    # None processes the backlog and stops.
    trigger_interval: str | None = DEFAULT_TRIGGER
    # The state partition count is fixed on a stream's first run. None uses spark.sql.shuffle.partitions.
    state_partitions: int | None = None
    table_format: str = "parquet"
    rules: Rules = field(default_factory=Rules)

    @classmethod
    def from_env(cls, env: Mapping[str, str] = os.environ) -> "Settings":
        """Read each setting from the environment variable of the same name in upper case."""
        missing = [
            name for name in ("LAKE_PATH", "CHECKPOINT_PATH") if not env.get(name)
        ]
        if missing:
            raise ValueError(
                f"set {' and '.join(missing)} to storage that the whole cluster shares"
            )
        return cls(
            **_read(env, _DEPLOYMENT_VARIABLES),
            rules=Rules(**_read(env, _RULE_VARIABLES)),
        )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def _parse_duration(text: str) -> timedelta | None:
    if text == "unlimited":
        return None
    if not (match := re.fullmatch(r"(\d+) *(second|minute|hour|day)s?", text)):
        raise ValueError("expected a span such as 10 minutes, or unlimited")
    return timedelta(**{f"{match[2]}s": int(match[1])})


_DEPLOYMENT_VARIABLES = {
    "lake_path": str,
    "checkpoint_path": str,
    "message_path": str,
    "kafka_bootstrap": str,
    "kafka_topic": str,
    "max_messages_per_batch": int,
    "trigger_interval": str,
    "state_partitions": int,
    "table_format": str,
}
_RULE_VARIABLES = {
    "brute_force_threshold": int,
    "port_scan_threshold": int,
    "estimate_distinct": _parse_bool,
    "lateness": _parse_duration,
    "max_clock_lead": _parse_duration,
}


def _read(
    env: Mapping[str, str], parsers: Mapping[str, Callable[[str], object]]
) -> dict[str, object]:
    values = {}
    for name, parse in parsers.items():
        if text := env.get(name.upper()):
            try:
                values[name] = parse(text)
            except ValueError as error:
                raise ValueError(
                    f"{name.upper()} cannot be {text!r}: {error}"
                ) from None
    return values
