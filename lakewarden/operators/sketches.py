"""Traffic statistics from mergeable sketches. Each task shuffles a fixed-size summary instead of raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from lakewarden.functions.times import micros_between, utc_date

# The theta sketch keeps the 2**14 smallest hashes: at most 128 KB, exact up to that many IPs, and
# with a standard error of 0.8% beyond. Unlike HyperLogLog, its estimate is independent of row order.
_SKETCH_BITS = 14


def build_daily_ip_sketches(events: DataFrame) -> DataFrame:
    """Return the row count and a theta sketch of source IPs per date and log source."""
    # Hash the IPs first, because the sketch would skip empty strings.
    return events.groupBy(utc_date("event_ts").alias("event_date"), "source").agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("src_ip"), _SKETCH_BITS).alias("addresses"),
    )


def estimate_distinct_ips(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct IPs, for each source and for `all`."""
    sketch_union = theta_union_agg("addresses", _SKETCH_BITS)
    all_sources = sketches.groupBy("event_date", lit("all").alias("source")).agg(
        F.sum("row_count").alias("row_count"), sketch_union.alias("addresses")
    )
    running_window = Window.partitionBy("source").orderBy("day")
    return (
        sketches.unionByName(all_sources)
        .withColumn("day", unix_date("event_date"))
        .select(
            "event_date",
            "source",
            "row_count",
            theta_sketch_estimate("addresses").alias("ips_day"),
            theta_sketch_estimate(
                sketch_union.over(running_window.rangeBetween(-6, 0))
            ).alias("ips_7d"),
            theta_sketch_estimate(sketch_union.over(running_window)).alias(
                "ips_to_date"
            ),
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every IP with at least `min_share` of a source's rows, and none with less than half that.

    The frequent-items sketch's error is at most 3.5 / `max_tracked` of the rows, under a tenth of `min_share`.
    """
    cutoff_share = 0.75 * min_share
    top_k = int(2 / min_share)
    max_tracked = int(40 / min_share)
    frequent_ips = call_function(
        "approx_top_k", col("src_ip"), lit(top_k), lit(max_tracked)
    )
    return (
        events.groupBy("source")
        .agg(frequent_ips.alias("frequent"), count("*").alias("source_rows"))
        .select(
            "source",
            inline("frequent").alias("src_ip", "estimated_rows"),
            "source_rows",
        )
        .where(col("estimated_rows") >= col("source_rows") * cutoff_share)
    )


def lag_percentiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate per-host percentiles of lag from event time to arrival, with a rank error of at most 1/`accuracy`."""
    lag = micros_between("event_ts", "kafka_ts")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], accuracy
    )
    return events.groupBy("host").agg(
        count("*").alias("row_count"),
        F.min(lag).alias("min_lag_us"),
        *(
            estimates[index].alias(f"p{percentile}_us")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(lag).alias("max_lag_us"),
    )
