"""Order-dependent operators that stay parallel under heavy key skew.

A window partitioned by key sorts all of that key's rows in one task, and a range join compares them
pairwise. These functions give the same results in near-linear work, distributed over many tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    call_function,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from lakewarden.functions.times import SECOND, floor_div, to_micros
from lakewarden.sources.scratch import checkpoint_dataframe

# Maps each column name to an aggregate that can merge its own partial results: sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]

# In microseconds. One task sorts a key's distinct timestamps within a block (ten million at most), and
# one sorts that key's blocks (under ten thousand per day). Neither bound grows with data volume.
TIME_BLOCK = to_micros(10 * SECOND)


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column], per: str | None = None
) -> DataFrame:
    """Add a 1-based row number over a total order, without moving all rows to a single partition.

    The rows are range-sorted, and each partition is offset by the row count of those before it. `per`
    restarts the numbering for each value of a non-null, low-cardinality column, such as a date.
    """
    group_cols = [per] if per else []
    sorted_df = checkpoint_dataframe(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_part": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy(*group_cols, "_part").agg(
        count("*").alias("_rows"), F.max("_slot").alias("_last_slot")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per group, whatever the input size.
    offsets = broadcast(
        partition_sizes.select(
            *group_cols, "_part", (cumulative_rows - col("_last_slot")).alias("_shift")
        )
    )
    return sorted_df.join(offsets, [*group_cols, "_part"]).select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def running_totals(
    facts: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    totals: Aggregations,
    block: int = TIME_BLOCK,
) -> DataFrame:
    """Add to each probe row the `totals` of the facts with the same keys, at or before its position.

    Both DataFrames hold their position in the integer column `at`; negate it to look ahead instead.
    A probe with no matching facts gets nulls. This can be used as a running sum, an as-of join or,
    by subtracting two probes, a range join.

    Facts are pre-aggregated per position, and positions are bucketed into blocks. Rows are sorted only
    within a key and block. The carry-over from earlier blocks comes from a window over one row per block.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in totals.items()]
    aggregated_facts = (
        facts.groupBy(*keys, "at").agg(*agg_exprs).withColumn("_is_probe", lit(False))
    )
    timeline = aggregated_facts.unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    timeline = timeline.withColumn("_block", floor_div(col("at"), block))

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        timeline.groupBy(*keys, "_block")
        .agg(*agg_exprs, F.max("_is_probe").alias("_is_probe"))
        .withColumns(
            {
                name: agg_fn(name).over(prior_blocks_window)
                for name, agg_fn in totals.items()
            }
        )
        .where("_is_probe")
        .withColumn("_is_probe", lit(False))
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("at"), "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in totals.items()}
        )
        .where("_is_probe")
        .select(*probes.columns, *totals)
    )


def range_join_totals(
    intervals: DataFrame, probes: DataFrame, key: str, totals: Aggregations
) -> DataFrame:
    """For each probe, return partial `totals` of the same-key intervals that contain its position `at`.

    An interval covers the non-negative positions from `first` to `last`, inclusive. The result has up to
    one row per probe and tree level, and none for a key without intervals; the caller must aggregate them.

    Joining intervals to probes would be quadratic for a hot key. Instead, as in an interval tree, each
    interval is split at its coarsest power-of-two boundary. The left half covers everything from `first`
    on and the right half everything up to `last`, so both reduce to running totals.
    """

    def with_tree_position(df: DataFrame, position_col: str) -> DataFrame:
        half_index = call_function("shiftright", col(position_col), col("_level"))
        signed_position = when(half_index % 2 == 0, col(position_col)).otherwise(
            -col(position_col)
        )
        return df.withColumns({"_half": half_index, "at": signed_position})

    # An interval is split at the highest bit in which its endpoints differ.
    intervals = intervals.withColumn(
        "_level", length(F.bin(col("first").bitwiseXOR(col("last")))) - 1
    )
    endpoints = intervals.withColumn(
        "_end", explode(array_distinct(array("first", "last")))
    )
    level_probes = probes.join(intervals.select(key, "_level").distinct(), key)
    partial_totals = running_totals(
        with_tree_position(endpoints, "_end"),
        with_tree_position(level_probes, "at"),
        [key, "_level", "_half"],
        totals,
    )
    return partial_totals.drop("_level", "_half", "at")
