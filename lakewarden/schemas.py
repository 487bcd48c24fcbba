"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT, LONG = IntegerType(), LongType()
DATE, TIMESTAMP = DateType(), TimestampType()
STRINGS = ArrayType(STRING)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_DETAIL_FIELDS = {
    "source": STRING,
    "host": STRING,
    "src_ip": STRING,
    "dst_ip": STRING,
    "dst_port": INT,
    "user_name": STRING,
    "outcome": STRING,
    "http_method": STRING,
    "http_path": STRING,
    "http_status": INT,
    "user_agent": STRING,
    "bytes": LONG,
}
_POSITION_FIELDS = {"topic": STRING, "msg_partition": INT, "msg_offset": LONG}
_ARRIVAL_FIELDS = {"kafka_ts": TIMESTAMP, "ingested_at": TIMESTAMP}
_EVENT_FIELDS = {
    "event_id": STRING,
    "event_ts": TIMESTAMP,
    **_DETAIL_FIELDS,
    **_ARRIVAL_FIELDS,
}
_WINDOW_FIELDS = {"window_start": TIMESTAMP, "window_end": TIMESTAMP, "src_ip": STRING}
_CLASSIFICATION_FIELDS = {"alert_type": STRING, "severity": STRING}
_DAILY_ALERT_FIELDS = {
    "alert_date": DATE,
    **_CLASSIFICATION_FIELDS,
    "alert_count": LONG,
    "distinct_attackers": LONG,
}
_THREAT_ACTOR_FIELDS = {
    "src_ip": STRING,
    "total_alerts": LONG,
    "attack_techniques": LONG,
    "alert_types": STRINGS,
    "first_seen": TIMESTAMP,
    "last_seen": TIMESTAMP,
    "risk_score": LONG,
}

DETAIL_COLUMNS = tuple(_DETAIL_FIELDS)
POSITION_COLUMNS = tuple(_POSITION_FIELDS)

# Logs, from the sensor to the event table.
RECORD = struct(event_id=STRING, ts=STRING, **_DETAIL_FIELDS)
MESSAGE = struct(
    msg_key=BINARY, msg_value=BINARY, **_POSITION_FIELDS, kafka_ts=TIMESTAMP
)
RAW_MESSAGE = struct(
    kafka_key=STRING, raw_json=STRING, **_POSITION_FIELDS, **_ARRIVAL_FIELDS
)
QUARANTINED = struct(raw_json=STRING, **_ARRIVAL_FIELDS, rejection_reason=STRING)
EVENT = struct(**_EVENT_FIELDS)
DATED_EVENT = struct(**_EVENT_FIELDS, event_date=DATE)

# Maps each record column to its JSON key. `user` is an SQL keyword, so its column is named `user_name`.
JSON_KEYS = {name: name for name in RECORD.names} | {"user_name": "user"}
PAYLOAD = struct(**{JSON_KEYS[field.name]: field.dataType for field in RECORD})

# Alerts.
BRUTEFORCE_ALERT = struct(
    **_WINDOW_FIELDS,
    failed_attempts=LONG,
    distinct_users=LONG,
    targeted_users=STRINGS,
    **_CLASSIFICATION_FIELDS,
)
PORTSCAN_ALERT = struct(
    **_WINDOW_FIELDS,
    distinct_ports=LONG,
    connection_attempts=LONG,
    target_hosts=STRINGS,
    **_CLASSIFICATION_FIELDS,
)
SQLI_ALERT = struct(
    event_ts=TIMESTAMP,
    src_ip=STRING,
    host=STRING,
    http_method=STRING,
    http_path=STRING,
    http_status=INT,
    user_agent=STRING,
    **_CLASSIFICATION_FIELDS,
)

# Marts.
ALERT_FACT = struct(
    alert_id=STRING,
    detected_at=TIMESTAMP,
    src_ip=STRING,
    **_CLASSIFICATION_FIELDS,
    event_count=LONG,
    evidence=STRING,
    severity_rank=INT,
)
DAILY_ALERTS = struct(**_DAILY_ALERT_FIELDS)
DAILY_ALERTS_BY_BATCH = struct(**_DAILY_ALERT_FIELDS, first_batch=INT, last_batch=INT)
THREAT_ACTOR = struct(**_THREAT_ACTOR_FIELDS)
RANKED_THREAT_ACTOR = struct(**_THREAT_ACTOR_FIELDS, risk_position=LONG)
ADDRESS_SKETCH = struct(
    event_date=DATE, source=STRING, row_count=LONG, addresses=BINARY
)

# External reference data: the threat feed and analyst verdicts.
FEED_CHANGE = struct(
    indicator_id=LONG,
    revision=LONG,
    received_at=TIMESTAMP,
    provider=STRING,
    cidr=STRING,
    category=STRING,
    confidence=INT,
    withdrawn=BOOLEAN,
)
IP_VERDICT = struct(src_ip=STRING, malicious=INT, reviewed_at=TIMESTAMP)
PATH_VERDICT = struct(
    review_id=LONG, http_path=STRING, injection=INT, reviewed_at=TIMESTAMP
)
