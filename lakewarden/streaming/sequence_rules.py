"""Rules for `InOrderJob`: failure streaks, logins after denials, and paging."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    create_map,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    stack,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType

from lakewarden.functions import kinds
from lakewarden.functions.times import HOUR, floor_div, to_micros
from lakewarden.operators.ordered import running_totals
from lakewarden.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from lakewarden.sources.tables import Table


def _findings_table(name: str, **columns: DataType) -> Table:
    return Table(
        "gold", name, struct(**columns, found_on=DATE), partition_by=("found_on",)
    )


@dataclass(frozen=True)
class FailureStreaks:
    """Detects a successful login after at least `min_failures` consecutive failures for the same user and IP."""

    min_failures: int = 10

    key = ("src_ip", "user_name")
    lookback = timedelta(0)
    found_at = "success_at"
    table = _findings_table(
        "failure_streaks",
        src_ip=STRING,
        user_name=STRING,
        success_at=TIMESTAMP,
        failed_attempts=LONG,
        first_failure_at=TIMESTAMP,
    )

    def relevant(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select login attempts. `failures` is the number of failures a row represents, or 0 for a success."""
        attempts = df.where(
            (kinds.is_failed_login() | kinds.is_successful_login())
            & isnotnull("user_name")
        )
        failures = kinds.is_failed_login().cast("long").alias("failures")
        return attempts.select(
            "src_ip",
            "user_name",
            unix_micros("event_ts").alias("at"),
            failures,
            *extra_columns,
        )

    def evaluate(self, finalized_df: DataFrame) -> DataFrame:
        """Group failures into streaks by their next successful login, which is null for an open streak.

        Avoids a join to handle skew: a hot account is pre-aggregated before each shuffle and sorted in time buckets.
        """
        reversed_df = finalized_df.withColumns(
            {"time": timestamp_micros("at"), "at": -col("at")}
        )
        successes = reversed_df.where(col("failures") == 0).withColumnRenamed(
            "time", "success_at"
        )
        failures_by_time = reversed_df.where(col("failures") > 0).groupBy(
            *self.key, "at", "time"
        )
        failures = failures_by_time.agg(F.sum("failures").alias("failures"))
        return (
            running_totals(successes, failures, self.key, {"success_at": F.min})
            .groupBy(*self.key, "success_at")
            .agg(
                F.sum("failures").alias("failed_attempts"),
                F.min("time").alias("first_failure_at"),
            )
        )

    def findings(self, evaluated_df: DataFrame) -> DataFrame:
        """Return the streaks that ended in a success after at least `min_failures` failures."""
        return evaluated_df.where(
            isnotnull("success_at") & (col("failed_attempts") >= self.min_failures)
        )

    def memory(self, evaluated_df: DataFrame, watermark: int) -> DataFrame:
        """Return the state to carry forward: one row per open streak, timestamped at its first failure."""
        at = unix_micros("first_failure_at").alias("at")
        failures = col("failed_attempts").alias("failures")
        return evaluated_df.where(isnull("success_at")).select(*self.key, at, failures)


@dataclass(frozen=True)
class ProbeThenLogin:
    """Detects a successful login from an IP that the firewall denied within the lookback window."""

    lookback: timedelta = timedelta(minutes=10)

    key = ("src_ip",)
    found_at = "login_at"
    table = _findings_table(
        "probe_then_login",
        event_id=STRING,
        src_ip=STRING,
        login_at=TIMESTAMP,
        denials=LONG,
        denied_ports=LONG,
        last_denied_at=TIMESTAMP,
    )

    def relevant(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select successful logins and denied connections."""
        return df.where(
            kinds.is_successful_login() | kinds.is_denied_connection()
        ).select(
            "src_ip",
            "event_id",
            unix_micros("event_ts").alias("at"),
            kinds.is_login().alias("is_login"),
            when(kinds.is_connection(), col("dst_port")).alias("port"),
            *extra_columns,
        )

    def evaluate(self, finalized_df: DataFrame) -> DataFrame:
        """Count denials per login with running sums, as a join would pair every login and denial of a hot IP."""
        logins = (
            finalized_df.where("is_login").select("event_id", "src_ip", "at").distinct()
        )
        deltas = self._count_changes(finalized_df.where(~col("is_login")))
        aggregations = {
            "denials": F.sum,
            "denied_ports": F.sum,
            "last_denied_at": F.max,
        }
        return running_totals(deltas, logins, self.key, aggregations).where(
            col("denials") > 0
        )

    def findings(self, evaluated_df: DataFrame) -> DataFrame:
        """Return every login with a denial in its lookback window."""
        return evaluated_df.withColumn("login_at", timestamp_micros("at"))

    def memory(self, evaluated_df: DataFrame, watermark: int) -> None:
        """Carry no state forward, as this rule only needs the lookback window."""

    def _count_changes(self, denials: DataFrame) -> DataFrame:
        """Emit +1 when an event ID or port enters the lookback window and -1 when it leaves.

        Occurrences within one lookback-sized bucket always overlap, so each bucket needs only its first and
        last. Its interval starts no earlier than the previous one ends, so a value is not double-counted.
        """
        lookback_micros = to_micros(self.lookback)
        counter_values = create_map(
            lit("denials"), "event_id", lit("denied_ports"), col("port").cast("string")
        )
        buckets = (
            denials.select(
                "src_ip", "at", explode(counter_values).alias("counter", "value")
            )
            .where(isnotnull("value"))
            .groupBy(
                "src_ip", "counter", "value", floor_div(col("at"), lookback_micros)
            )
            .agg(
                F.min("at").alias("enters"),
                (F.max("at") + lookback_micros + 1).alias("leaves"),
            )
        )
        previous_end = lag("leaves").over(
            Window.partitionBy("src_ip", "counter", "value").orderBy("enters")
        )
        deltas = buckets.withColumn("enters", greatest("enters", previous_end)).select(
            "src_ip",
            "counter",
            stack(lit(2), "enters", lit(1), "leaves", lit(-1)).alias("at", "step"),
        )
        counters = (
            when(col("counter") == name, col("step")).otherwise(0).alias(name)
            for name in ("denials", "denied_ports")
        )
        denial_times = denials.select(
            "src_ip", "at", timestamp_micros("at").alias("last_denied_at")
        )
        return deltas.select("src_ip", "at", *counters).unionByName(
            denial_times, allowMissingColumns=True
        )


@dataclass(frozen=True)
class Paging:
    """Pages on critical brute-force alerts, suppressing further pages for the same IP for `quiet_time`."""

    quiet_time: timedelta = HOUR

    key = ("src_ip",)
    lookback = timedelta(0)
    found_at = "paged_at"
    table = _findings_table(
        "page_outbox",
        src_ip=STRING,
        paged_at=TIMESTAMP,
        failed_attempts=LONG,
        suppressed_before=LONG,
    )

    def relevant(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select critical alerts with an IP and a window start. `alerts` is the number of alerts a row represents."""
        critical_alerts = df.where(col("severity") == "critical").dropna(
            subset=["src_ip", "window_start"]
        )
        alert_count = lit(1).cast("long").alias("alerts")
        return critical_alerts.select(
            "src_ip",
            unix_micros("window_start").alias("at"),
            alert_count,
            "failed_attempts",
            *extra_columns,
        )

    def findings(self, evaluated_df: DataFrame) -> DataFrame:
        """Return one row per page."""
        return evaluated_df.select("src_ip", inline("pages")).withColumn(
            "paged_at", timestamp_micros("at")
        )

    def memory(self, evaluated_df: DataFrame, watermark: int) -> DataFrame:
        """Carry forward each IP's last page while it is within `quiet_time` or has unreported suppressed alerts.

        The suppressed alerts are collapsed into one row timestamped just after the page.
        """
        last_paged_at = element_at("pages", -1).at
        suppressed = col("suppressed")
        pending_df = evaluated_df.where(
            (suppressed > 0) | (last_paged_at > watermark - to_micros(self.quiet_time))
        )
        state_rows = stack(
            lit(2), last_paged_at, lit(1).cast("long"), last_paged_at + 1, suppressed
        ).alias("at", "alerts")
        return pending_df.select(
            "src_ip", state_rows, lit(None).alias("failed_attempts")
        ).where(col("alerts") > 0)

    def evaluate(self, finalized_df: DataFrame) -> DataFrame:
        """Compute each IP's `pages` and the number of alerts `suppressed` since the last one.

        Each page depends on the previous one, so an IP's windows are folded in time order. Alerts are pre-aggregated
        per window, so the array has at most one entry per minute of the batch, regardless of volume.
        """
        page_type = "struct<at long, failed_attempts long, suppressed_before long>"
        state_type = f"struct<pages array<{page_type}>, suppressed long>"

        def update_state(state: Column, window: Column) -> Column:
            last_page = try_element_at(state.pages, lit(-1))
            page = F.struct(window.at, window.failed_attempts, state.suppressed).cast(
                page_type
            )
            suppressed_state = F.struct(
                state.pages, state.suppressed + window.alerts
            ).cast(state_type)
            paged_state = F.struct(array_append(state.pages, page), lit(0)).cast(
                state_type
            )
            return when(
                window.at - last_page.at < to_micros(self.quiet_time), suppressed_state
            ).otherwise(paged_state)

        windows = finalized_df.groupBy("src_ip", "at").agg(
            F.sum("alerts").alias("alerts"),
            F.max("failed_attempts").alias("failed_attempts"),
        )
        sorted_windows = sort_array(
            collect_list(F.struct("at", "alerts", "failed_attempts"))
        )
        final_state = aggregate(
            sorted_windows, F.struct(array(), lit(0)).cast(state_type), update_state
        )
        return (
            windows.groupBy("src_ip")
            .agg(final_state.alias("state"))
            .select("src_ip", "state.*")
        )
