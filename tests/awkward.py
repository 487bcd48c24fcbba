"""Small synthetic extracts covering edge cases, including deliberately corrupted messages.

Values come from short lists and timestamps from a coarse grid, so ties, nulls, duplicates and exact
boundary values are common. The data is skewed: one IP address accounts for about a third of the rows.
"""

import json
from datetime import datetime, timedelta, timezone
from random import Random

from lakewarden.functions.times import DAY, HOUR, MINUTE, SECOND, utc
from tests.samples import bruteforce_alert, make_payload, portscan_alert, sqli_alert

TICK = timedelta(microseconds=1)
HOT_IP = "198.51.100.77"
INTERNAL_IPS = [f"10.0.0.{octet}" for octet in range(1, 7)]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_ADDRESSES = [
    "",
    " 10.0.0.1",
    "10.0.0.01",
    "256.1.1.1",
    "10.0.0.1\n",
    "2001:db8::1",
    "\uff41",
    "\U0001f600",
]
ADDRESSES = (
    [HOT_IP] * 9
    + INTERNAL_IPS
    + ["203.0.113.9", "0.0.0.0", "255.255.255.255"]
    + EDGE_CASE_ADDRESSES
)
ACCOUNTS = [None, "", "ada", "ada", "Ada", " ada", "jos\u00e9", "jose\u0301"]
HOSTS = [None, "", "web-1", "WEB-1", "db-1"]
PATHS = [
    None,
    "",
    "/",
    "/a--b",
    "/q?x=1' OR '1'='1",
    "/q?x=1 UNION\tSELECT 2--",
    "/q?x=union+select",
    "/q?x=%zz%27%20or%201=1%",
    "/q?x=%ff%253B%2520drop%2520table",
    "/q?x=%25252d%25252d",
    "/q?x=union\u00a0select",
    "/q?x=union \u017felect",
    "/" + "x" * 9000 + ";drop table",
]
BLOCKS = [
    HOT_IP,
    "198.51.100.9/24",
    "198.51.100.0/24",
    "0.0.0.0/0",
    "10.0.0.0/30",
    "255.255.255.255/32",
]
BAD_BLOCKS = [None, "", "10.0.0.0/33", "010.0.0.0/8", "::/0", "10.0.0.0/"]
# Timestamps that the queries use as cutoff, restart or end boundaries.
ANCHOR_TIMES = [
    utc(text)
    for text in (
        "2025-03-08 23:50",
        "2025-03-10 00:00",
        "2025-03-10 12:00",
        "2025-03-11 00:00",
        "2025-03-13 00:00",
        "2025-03-15 12:00",
        "2025-03-16 00:00",
        "2025-03-16 23:00",
    )
]
HISTORICAL_ANCHOR_TIMES = [
    utc("2025-02-01 12:00"),
    utc("2025-02-17 00:00"),
    utc("2025-03-01 00:00"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract, keyed by extract name."""
    rng = Random(seed)
    events = _simulate_delivery(
        rng, [*_generate_background_events(rng), *_generate_attack_events(rng)]
    )
    messages = [
        _make_kafka_message(rng, row, offset)
        for offset, row in enumerate(events)
        if rng.random() < 0.9
    ]
    duplicates = [
        {**row, "ingested_at": row["ingested_at"] + HOUR}
        for row in messages[100:130] + messages[120:125]
    ]
    review_times = [utc("2025-03-20"), utc("2025-03-21"), utc("2025-03-23")]
    return {
        "security_events": events,
        "sensor_records": [
            {**row, "ts": _random_timestamp_string(rng, row["event_ts"])}
            for row in events
        ]
        + [{}],
        "log_messages": messages,
        "raw_archive": messages + duplicates,
        **_generate_alerts(rng),
        "threat_feed": _generate_threat_feed(rng),
        "ip_verdicts": [
            {
                "src_ip": address,
                "malicious": rng.randrange(2),
                "reviewed_at": rng.choice(review_times),
            }
            for address in sorted({*ADDRESSES[:-2], "192.0.2.1"})
        ],
        "path_verdicts": [
            {
                "review_id": i,
                "http_path": path,
                "injection": i % 2,
                "reviewed_at": rng.choice(review_times),
            }
            for i, path in enumerate(rng.choices(PATHS[1:], k=14))
        ],
    }


def _random_minute(
    rng: Random, anchor_times: list[datetime] = ANCHOR_TIMES
) -> datetime:
    return (
        rng.choice(anchor_times)
        + rng.choice([-30, -15, -10, -1, 0, 0, 1, 10, 15, 30, 60]) * MINUTE
    )


def _random_timestamp(
    rng: Random, anchor_times: list[datetime] = ANCHOR_TIMES
) -> datetime:
    return _random_minute(rng, anchor_times) + rng.choice(
        [0 * TICK, 0 * TICK, TICK, -TICK, 30 * SECOND, SECOND / 4]
    )


def _generate_background_events(rng: Random) -> list[dict]:
    return [
        {
            "event_ts": _random_timestamp(rng),
            "source": rng.choice(["auth", "firewall", "web"]),
            "host": rng.choice(HOSTS),
            "src_ip": rng.choice(ADDRESSES),
            "dst_ip": rng.choice([None, "", *INTERNAL_IPS, "10.0.1.1", "10.0.1.2"]),
            "dst_port": rng.choice([None, -1, 22, 445, 3389, 70000]),
            "user_name": rng.choice(ACCOUNTS),
            "outcome": rng.choice(
                [
                    None,
                    "FAILURE",
                    "failure",
                    "success",
                    "success",
                    "allow",
                    "allow",
                    "deny",
                ]
            ),
            "http_method": rng.choice([None, "GET", "post"]),
            "http_path": rng.choice(PATHS),
            "http_status": rng.choice([None, 200, 399, 400]),
            "user_agent": rng.choice([None, "", "curl", "Curl"]),
            "bytes": rng.choice([None, -5, 0, 2**40]),
        }
        for _ in range(900)
    ]


def _generate_attack_events(rng: Random) -> list[dict]:
    """Generate bursts on both sides of each threshold: fast, spanning a minute boundary, slow, and distributed."""
    rows = []
    for size in (9, 10, 19, 20, 29, 30, 39, 40):
        for offset, step in ((0, 0), (0, 1), (50, 2), (0, 45)):
            start = _random_minute(rng) + offset * SECOND
            address = rng.choice(ADDRESSES)
            for i in range(size):
                common = {
                    "event_ts": start + i * step * SECOND,
                    "src_ip": address,
                    "host": rng.choice(HOSTS),
                }
                account = (
                    f"user{i}"
                    if step == 45
                    else "ada" if step else rng.choice(ACCOUNTS)
                )
                target = {
                    "dst_ip": f"10.0.2.{i if step == 2 else 0}",
                    "dst_port": 22 if step == 2 else size + i,
                }
                rows.append(
                    {
                        **common,
                        "source": "auth",
                        "outcome": "failure",
                        "user_name": account,
                    }
                )
                rows.append(
                    {
                        **common,
                        "source": "firewall",
                        "outcome": rng.choice(["allow", "deny"]),
                        **target,
                    }
                )
                if step == 1:
                    rows.append(
                        {
                            **common,
                            "source": "firewall",
                            "dst_ip": "192.0.2.1",
                            "dst_port": size,
                        }
                    )
            login_ts = start + rng.choice(
                [0 * TICK, MINUTE, 11 * MINUTE, 11 * MINUTE + TICK]
            )
            rows.append(
                {
                    **common,
                    "event_ts": login_ts,
                    "source": "auth",
                    "outcome": "success",
                    "user_name": "ada",
                }
            )
        failed_login = {
            "event_ts": _random_timestamp(rng),
            "source": "auth",
            "outcome": "failure",
            "user_name": f"admin{size}",
        }
        rows += [
            {**failed_login, "src_ip": f"192.0.2.{size + i % (4 if size % 2 else 5)}"}
            for i in range(size)
        ]
    return rows


def _simulate_delivery(rng: Random, events: list[dict]) -> list[dict]:
    """Assign event IDs and arrival times, and redeliver some events as exact or modified duplicates."""
    delays = [0 * TICK] * 8 + [
        -45 * SECOND,
        SECOND,
        2 * MINUTE,
        10 * MINUTE,
        11 * MINUTE,
        DAY,
    ]
    rows = []
    for i, event in enumerate(events):
        arrival = event["event_ts"].replace(microsecond=0) + rng.choice(delays)
        row = {
            **event,
            "event_id": "" if i % 15 == 0 else f"id{i}",
            "kafka_ts": arrival,
            "ingested_at": arrival,
        }
        changes = [
            {},
            {"host": None},
            {"kafka_ts": arrival + HOUR},
            {"event_ts": row["event_ts"] + 10 * MINUTE},
        ]
        rows += [row, row | rng.choice(changes)] if rng.random() < 0.1 else [row]
    rng.shuffle(rows)
    return rows


def _random_timestamp_string(rng: Random, ts: datetime) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(
            [
                None,
                "",
                "soon",
                "2025",
                "2025-02-30T00:00:00Z",
                "1741608000",
                "2025-03-11",
            ]
        )
    offset_ts = ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
    naive_ts = ts.replace(tzinfo=None)
    return rng.choice(
        [
            ts.isoformat(),
            offset_ts.isoformat(),
            f"{naive_ts.isoformat()}Z",
            str(naive_ts),
        ]
    )


def _make_kafka_message(rng: Random, row: dict, offset: int) -> dict:
    payload = make_payload(row) | {"ts": _random_timestamp_string(rng, row["event_ts"])}
    faults = [
        {"event_id": None},
        {"src_ip": None},
        {"source": " AUTH "},
        {"source": None},
        {"dst_port": "22"},
        {"dst_port": 2**31},
        {"http_status": 200.0},
        {"bytes": 2**70},
        {"host": 7},
        {"user": True},
        {"Source": "web", "extra": {"source": "auth"}, "tags": ["web"]},
    ]
    if rng.random() < 0.1:
        payload |= rng.choice(faults)
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    if rng.random() < 0.05:
        text = rng.choice(
            [
                None,
                "",
                "{}",
                "null",
                "plain text",
                text[:-1],
                text[:70],
                f"[{text}]",
                f"{text} x",
            ]
        )
    return {
        "msg_key": row["src_ip"].encode() or None,
        "msg_value": None if text is None else text.encode(),
        "kafka_key": row["src_ip"],
        "raw_json": text,
        "topic": "security-logs",
        "msg_partition": offset % 2,
        "msg_offset": 999_900 + offset // 2,
        "kafka_ts": row["kafka_ts"],
        "ingested_at": row["ingested_at"],
    }


def _generate_alerts(rng: Random) -> dict[str, list[dict]]:
    anchor_times = HISTORICAL_ANCHOR_TIMES + ANCHOR_TIMES
    faults = [
        {"src_ip": None},
        {"window_start": None, "event_ts": None},
        {"severity": None},
        {"severity": "HIGH"},
        {"alert_type": "Brute Force"},
        {"http_status": None},
        {"targeted_users": [], "target_hosts": []},
    ]

    def make_overrides() -> dict:
        return {
            "src_ip": rng.choice(
                [address for address in ADDRESSES if address not in INTERNAL_IPS[2:]]
            ),
            "severity": rng.choice(["critical", "high", "medium", "low"]),
            "failed_attempts": rng.choice([10, 30, 31]),
            "targeted_users": rng.choices(ACCOUNTS, k=3),
            "target_hosts": [f"10.0.2.{rng.randrange(30)}" for _ in range(3)],
            "host": rng.choice(HOSTS),
            **(rng.choice(faults) if rng.random() < 0.2 else {}),
        }

    tables = {
        "bruteforce_history": [
            bruteforce_alert(_random_minute(rng, anchor_times)) | make_overrides()
            for _ in range(300)
        ],
        "portscan_history": [
            portscan_alert(_random_minute(rng, anchor_times)) | make_overrides()
            for _ in range(120)
        ],
        "sqli_history": [
            sqli_alert(_random_timestamp(rng, anchor_times)) | make_overrides()
            for _ in range(200)
        ],
    }
    return {name: rows + rows[:10] for name, rows in tables.items()}


def _generate_threat_feed(rng: Random) -> list[dict]:
    deliveries = {
        (
            rng.randrange(-2, 25),
            rng.randrange(4),
            _random_minute(rng, HISTORICAL_ANCHOR_TIMES + ANCHOR_TIMES),
        )
        for _ in range(120)
    }
    rows = [
        {
            "indicator_id": indicator_id,
            "revision": revision,
            "received_at": received_at,
            "provider": "list",
            "cidr": rng.choice(BLOCKS * 3 + BAD_BLOCKS),
            "category": rng.choice([None, "scanner"]),
            "confidence": rng.choice([None, 10, 100]),
            "withdrawn": rng.random() < 0.25,
        }
        for indicator_id, revision, received_at in sorted(deliveries)
    ]
    return rows + rows[:10]
