"""Core lake table definitions. Job-specific tables are declared alongside their jobs."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from lakewarden import schemas


@dataclass(frozen=True)
class Table:
    """A table at `<lake>/<layer>/<name>`.

    Tables with a `key` are upserted by appending: reads return the row with the highest `newest_by` for each key.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()


RAW_EVENTS = Table("bronze", "raw_events", schemas.RAW_MESSAGE)

QUARANTINE = Table("silver", "quarantine", schemas.QUARANTINED)
REMAINING_QUARANTINE = Table("silver", "quarantine_remaining", schemas.QUARANTINED)
EVENTS = Table(
    "silver", "events", schemas.DATED_EVENT, partition_by=("event_date", "source")
)

BRUTEFORCE_ALERTS = Table("gold", "alerts_bruteforce", schemas.BRUTEFORCE_ALERT)
PORTSCAN_ALERTS = Table("gold", "alerts_portscan", schemas.PORTSCAN_ALERT)
SQLI_ALERTS = Table("gold", "alerts_sqli", schemas.SQLI_ALERT)

ALERT_FACT = Table("marts", "fct_security_alerts", schemas.ALERT_FACT)
DAILY_ALERTS = Table("marts", "agg_alerts_daily", schemas.DAILY_ALERTS)
THREAT_ACTORS = Table("marts", "dim_threat_actors", schemas.RANKED_THREAT_ACTOR)
ADDRESS_SKETCHES = Table("marts", "address_sketches", schemas.ADDRESS_SKETCH)

ALERT_TABLES = (BRUTEFORCE_ALERTS, PORTSCAN_ALERTS, SQLI_ALERTS)
DERIVED_TABLES = (QUARANTINE, EVENTS, *ALERT_TABLES)
INGEST_TABLES = (RAW_EVENTS, *DERIVED_TABLES)
MARTS = (ALERT_FACT, DAILY_ALERTS, THREAT_ACTORS)
