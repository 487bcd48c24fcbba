"""Data quality checks for the alert models and a freshness check for the event table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from lakewarden.functions.grading import ALERT_TYPES, SEVERITY_RANKS
from lakewarden.functions.rows import create_literal_df, union_all
from lakewarden.functions.times import MINUTE, clock, period_index
from lakewarden.operators.alerts import alert_id
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import stored

_CHECK_KEY = ("model", "column_name", "check_name")


@dataclass(frozen=True)
class Check:
    """A column-level check: `not_null`, `unique` or `accepted_values`. Only `not_null` fails on nulls."""

    model: str
    column_name: str
    check_name: str
    accepted: tuple[str, ...] = ()

    def suspect(self) -> Column:
        """Return a predicate matching failing rows or, for `unique`, potential duplicates."""
        value = col(self.column_name)
        match self.check_name:
            case "not_null":
                return value.isNull()
            case "unique":
                return value.isNotNull()
            case "accepted_values":
                return ~value.isin(*self.accepted)
        raise ValueError(f"unknown check {self.check_name!r}")


ALERT_CHECKS = (
    *(
        check
        for view in ("stg_alerts_bruteforce", "stg_alerts_portscan", "stg_alerts_sqli")
        for check in (
            Check(view, "detected_at", "not_null"),
            Check(view, "src_ip", "not_null"),
            Check(view, "severity", "accepted_values", tuple(SEVERITY_RANKS)),
        )
    ),
    Check("fct_security_alerts", "alert_id", "not_null"),
    Check("fct_security_alerts", "alert_id", "unique"),
    Check("fct_security_alerts", "alert_type", "accepted_values", ALERT_TYPES),
    Check("dim_threat_actors", "src_ip", "not_null"),
    Check("dim_threat_actors", "src_ip", "unique"),
)


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = ALERT_CHECKS
) -> DataFrame:
    """Return one row per check on the given models, with counts of failing rows and distinct invalid values.

    Each model is scanned once for all its checks, and all models share one query plan.
    """
    checks = [check for check in checks if check.model in models]
    if not checks:
        raise ValueError(f"no check applies to any of {sorted(models)}")
    spark = next(iter(models.values())).sparkSession
    # Zero-count placeholders ensure that checks without violations still get a result row.
    placeholders = create_literal_df(
        spark,
        [(check_no, 0) for check_no in range(len(checks))],
        "check_no int, copies long",
    )
    candidates = (
        _candidate_violations(models[name], name, checks)
        for name in dict.fromkeys(check.model for check in checks)
    )
    labels = {
        name: lit([getattr(check, name) for check in checks])[col("check_no")]
        for name in _CHECK_KEY
    }
    return (
        union_all(candidates)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("check_no", "value")
        .agg(F.sum("copies").alias("copies"))
        .where((labels["check_name"] != "unique") | (col("copies") != 1))
        .groupBy("check_no")
        .agg(F.sum("copies").alias("failing_rows"), count("value").alias("bad_values"))
        .withColumns({**labels, "passed": col("failing_rows") == 0})
        .select(*_CHECK_KEY, "failing_rows", "bad_values", "passed")
    )


def _candidate_violations(
    df: DataFrame, model: str, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per potential violation in this model, with the check index and the column value."""

    def build_candidate(check_no: int, check: Check) -> Column:
        value = col(check.column_name).cast("string")
        return when(
            check.suspect(),
            struct(lit(check_no).alias("check_no"), value.alias("value")),
        )

    candidates = array(
        *(
            build_candidate(check_no, check)
            for check_no, check in enumerate(checks)
            if check.model == model
        )
    )
    return (
        df.select(inline(candidates))
        .where(isnotnull("check_no"))
        .withColumn("copies", lit(1))
    )


def with_problems(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a `problems` column listing each staged alert's check violations in alphabetical order."""
    alerts_with_ids = {
        name: df.withColumn("alert_id", alert_id()) for name, df in staged.items()
    }
    id_counts = (
        union_all(alerts_with_ids.values())
        .groupBy("alert_id")
        .agg(count("alert_id").alias("copies"))
    )
    # Materialise this side of the join so that its size is known and Spark can split partitions skewed by a hot ID.
    duplicate_ids = stored(id_counts.where(col("copies") > 1), "repeated-alert-ids")
    conditions = {
        "bad_alert_type": ~col("alert_type").isin(*ALERT_TYPES),
        "bad_severity": ~col("severity").isin(*SEVERITY_RANKS),
        "null_alert_id": isnull("alert_id"),
        "null_detected_at": isnull("detected_at"),
        "null_src_ip": isnull("src_ip"),
        "repeated_alert_id": isnotnull("copies"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return {
        name: df.join(duplicate_ids, "alert_id", "left").select(
            *staged[name].columns, problems.alias("problems")
        )
        for name, df in alerts_with_ids.items()
    }


def failing_alerts(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the alerts that fail any check. `origin` is their table's key in `staged`."""
    return union_all(
        df.where(size("problems") > 0).select(lit(name).alias("origin"), "*")
        for name, df in with_problems(staged).items()
    )


def valid_alerts(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the staged alerts that pass all checks."""
    return {
        name: df.where(size("problems") == 0).drop("problems")
        for name, df in with_problems(staged).items()
    }


def freshness(
    events: DataFrame,
    as_of_times: Sequence[datetime | None] = (None,),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the latest event's lag behind each given time (None means now). An empty table is stale.

    The lag counts minute boundaries crossed, so 00:00:59 to 00:16:00 is 16.
    """
    lag = period_index("as_of", MINUTE) - period_index("newest_event", MINUTE)
    return (
        events.agg(F.max("event_ts").alias("newest_event"))
        .select(explode(array(*map(clock, as_of_times))).alias("as_of"), "newest_event")
        .withColumns(
            {
                "lag_minutes": lag,
                "is_stale": lag.isNull() | (lag > rules.freshness_limit // MINUTE),
            }
        )
    )
