"""End-to-end pipeline: publish records, ingest them as a stream, then build and test the marts."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, lit

from lakewarden.functions.rows import union_all
from lakewarden.operators.alerts import stage_alerts
from lakewarden.operators.checks import run_checks
from lakewarden.operators.parsing import encode_messages
from lakewarden.plans.marts import build_all, read_alerts
from lakewarden.plans.refresh import CHECK_RESULTS
from lakewarden.settings import Settings
from lakewarden.sources.lake import Lake
from lakewarden.sources.messages import open_topic
from lakewarden.sources.tables import INGEST_TABLES, MARTS, THREAT_ACTORS
from lakewarden.streaming.ingest import run_ingest


def run_pipeline(records: DataFrame, settings: Settings) -> Lake:
    """Publish and ingest sensor records, then build and test the marts. Failed checks do not abort the run."""
    spark = records.sparkSession
    open_topic(settings).publish(encode_messages(records))
    run_ingest(spark, replace(settings, trigger_interval=None))
    lake = Lake.of(spark, settings)
    lake.replace(
        CHECK_RESULTS, run_checks(build_all(lake, stage_alerts(read_alerts(lake))))
    )
    return lake


def build_pipeline_report(lake: Lake) -> DataFrame:
    """Return rows per table, failing rows per check and risk score per attacker as (`section`, `label`, `total`)."""
    counts = [
        lake.read(table).agg(lit("table"), lit(table.name), count("*"))
        for table in INGEST_TABLES + MARTS
    ]
    check_label = concat_ws(".", "model", "column_name", "check_name")
    checks = lake.read(CHECK_RESULTS).select(lit("check"), check_label, "failing_rows")
    risk_scores = lake.read(THREAT_ACTORS).select(lit("risk"), "src_ip", "risk_score")
    return union_all(
        df.toDF("section", "label", "total") for df in (*counts, checks, risk_scores)
    )
