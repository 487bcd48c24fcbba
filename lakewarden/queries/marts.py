"""Queries that build the alert marts and run their data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.rows import create_literal_df
from lakewarden.functions.times import SECOND
from lakewarden.operators import alerts, checks, reports
from lakewarden.plans import marts
from lakewarden.queries import inputs
from lakewarden.settings import DEFAULT_RULES
from lakewarden.sources import tables
from lakewarden.sources.extracts import ALERT_EXTRACTS
from lakewarden.sources.lake import Lake


def _staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return alerts.stage_alerts(inputs.alerts(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_fact(inputs.alerts(spark, data_dir))


def staged_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brute-force alerts in the common alert schema, with their evidence."""
    return _staged(spark, data_dir)["stg_alerts_bruteforce"]


def staged_portscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port-scan alerts in the common alert schema, with their evidence."""
    return _staged(spark, data_dir)["stg_alerts_portscan"]


def staged_sqli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SQL injection alerts in the common alert schema, with their evidence."""
    return _staged(spark, data_dir)["stg_alerts_sqli"]


def alert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging views and write all alerts to one fact table with IDs and severity ranks."""
    staged = _staged(spark, data_dir)
    marts.register_staging_views(staged)
    return marts.build_fact(Lake.scratch(spark), staged)


def alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts of alerts and distinct attackers by type and severity."""
    return Lake.scratch(spark).replace(
        tables.DAILY_ALERTS, alerts.daily_alerts(_fact(spark, data_dir))
    )


def threat_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one scored and ranked row per attacker IP."""
    return Lake.scratch(spark).replace(
        tables.THREAT_ACTORS, alerts.threat_ranking(_fact(spark, data_dir))
    )


def alert_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, uniqueness and accepted-value checks on the staging views and marts."""
    staged = _staged(spark, data_dir)
    fact = alerts.build_fact_from_staged(staged.values())
    actors = alerts.threat_actors(fact)
    return checks.run_checks(
        {**staged, tables.ALERT_FACT.name: fact, tables.THREAT_ACTORS.name: actors}
    )


def alert_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored alerts that fail data quality checks, each with all its violations."""
    staged_by_origin = dict(zip(ALERT_EXTRACTS, _staged(spark, data_dir).values()))
    return checks.failing_alerts(staged_by_origin).select(
        "origin", *alerts.FEED_COLUMNS, "problems"
    )


def mart_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test every model, then repeat in gated mode, skipping models downstream of a failure."""
    lake = Lake.scratch(spark)
    results = [
        (mode, *result)
        for mode in ("ungated", "gated")
        for result in marts.build_and_test(
            lake, inputs.alerts(spark, data_dir), gated=mode == "gated"
        )
    ]
    return create_literal_df(
        spark,
        results,
        "mode string, model string, status string, row_count long, failed_checks int",
    )


def check_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Check event freshness at `as_of`, then just before and at the freshness deadline, assuming no new events."""
    deadline = as_of + DEFAULT_RULES.freshness_limit
    return checks.freshness(
        inputs.events(spark, data_dir), [as_of, deadline - SECOND, deadline]
    )


def critical_report(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Return critical alerts from the last hour with their evidence, newest first."""
    return reports.critical_report(_fact(spark, data_dir), as_of)
