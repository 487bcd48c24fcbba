"""Helpers for building small test inputs. All addresses, accounts and requests in the tests are synthetic."""

import json
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden import schemas
from lakewarden.functions.times import utc
from lakewarden.sources.extracts import EXTRACT_SCHEMAS, extract_path

START = utc("2025-03-16 12:00")
ATTACKER = "203.0.113.9"

_id_counter = count()


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def event(time: datetime = START, **fields: object) -> dict:
    """Build a valid web event with a unique ID and no ingestion delay."""
    timestamps = dict.fromkeys(("event_ts", "kafka_ts", "ingested_at"), time)
    return {
        "event_id": f"e{next(_id_counter)}",
        "source": "web",
        "src_ip": ATTACKER,
        **timestamps,
        **fields,
    }


def failure(time: datetime = START, **fields: object) -> dict:
    return event(
        time, **{"source": "auth", "outcome": "failure", "user_name": "ada", **fields}
    )


def success(time: datetime = START, **fields: object) -> dict:
    return failure(time, outcome="success", **fields)


def probe(port: int | None, time: datetime = START, **fields: object) -> dict:
    return event(
        time,
        **{
            "source": "firewall",
            "outcome": "deny",
            "dst_ip": "10.0.0.1",
            "dst_port": port,
            **fields,
        },
    )


def bruteforce_alert(time: datetime | None = START, **fields: object) -> dict:
    metrics = {"failed_attempts": 30, "distinct_users": 1, "targeted_users": ["ada"]}
    classification = {"alert_type": "brute_force", "severity": "critical"}
    return {
        "window_start": time,
        "src_ip": ATTACKER,
        **metrics,
        **classification,
        **fields,
    }


def portscan_alert(time: datetime | None = START, **fields: object) -> dict:
    metrics = {
        "distinct_ports": 20,
        "connection_attempts": 25,
        "target_hosts": ["10.0.0.1"],
    }
    classification = {"alert_type": "port_scan", "severity": "medium"}
    return {
        "window_start": time,
        "src_ip": ATTACKER,
        **metrics,
        **classification,
        **fields,
    }


def sqli_alert(time: datetime | None = START, **fields: object) -> dict:
    request = {"http_method": "GET", "http_path": "/a--", "http_status": 403}
    classification = {"alert_type": "sql_injection", "severity": "medium"}
    return {"event_ts": time, "src_ip": ATTACKER, **request, **classification, **fields}


def make_payload(row: dict) -> dict:
    """Convert an event row to the JSON payload a sensor would send."""
    return {key: row.get(name) for name, key in schemas.JSON_KEYS.items()} | {
        "ts": row["event_ts"].isoformat()
    }


def message(content: dict | str | None) -> dict:
    """Wrap an event or raw text in a Kafka message with the next offset."""
    text, kafka_ts = content, START
    if isinstance(content, dict):
        text = json.dumps(make_payload(content))
        kafka_ts = content["kafka_ts"]
    metadata = {
        "topic": "security-logs",
        "msg_partition": 0,
        "msg_offset": next(_id_counter),
    }
    return {
        "msg_value": None if text is None else text.encode(),
        "raw_json": text,
        "kafka_ts": kafka_ts,
        **metadata,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, filling missing fields with null and dropping fields not in the schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.EVENT
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def write_parquet_file(
    directory: Path | str, rows: Iterable[dict], schema: StructType
) -> str:
    """Write rows to a new Parquet file in `directory` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), Path(directory) / f"{next(_id_counter)}.parquet"
    )
    return str(directory)


def write_extracts(directory: Path, **tables: Iterable[dict]) -> str:
    """Write each table to the extract of the same name and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, EXTRACT_SCHEMAS[name]),
            extract_path(str(directory), name),
        )
    return str(directory)


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows in order as dictionaries with timezone-aware timestamps."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index rows by the given columns, asserting that the key is unique."""
    rows = records(table)
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def crash(*_: object) -> None:
    """Raise `OSError` to simulate a job failing at the step this stub replaces."""
    raise OSError("made-up crash")


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted query plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def data_files(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
