"""Tests that compare the order-dependent operators with brute-force reference implementations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, spark_partition_id

from lakewarden.operators.ordered import (
    range_join_totals,
    with_global_row_number,
    running_totals,
)
from lakewarden.session import configured
from tests.comparison import assert_same_rows
from tests.samples import make_df_from_tuples


@pytest.mark.parametrize("per", [None, "day"])
def test_global_row_number_matches_window_function_across_partitions(spark, per):
    df = spark.range(500).select(
        "id", (col("id") % 3).alias("day"), (col("id") * 7 % 11).alias("score")
    )
    order_by = [desc("score"), asc("id")]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(df, "position", order_by, per)
    expected_position = row_number().over(
        Window.partitionBy(per or lit(0)).orderBy(*order_by)
    )

    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        numbered_df, df.withColumn("position", expected_position.cast("long"))
    )


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_running_totals_do_not_depend_on_block_size(spark, block):
    rng = Random(block)
    facts = [
        (rng.choice("aab"), rng.randrange(-30, 30), rng.choice([None, 1, 5]))
        for _ in range(80)
    ]
    probes = [(rng.choice("abc"), rng.randrange(-40, 40)) for _ in range(80)]

    def compute_expected_row(key: str, position: int) -> tuple:
        preceding = [fact for fact in facts if fact[0] == key and fact[1] <= position]
        amounts = [amount for _, _, amount in preceding if amount is not None]
        return (
            key,
            position,
            sum(amounts) if amounts else None,
            max((fact[1] for fact in preceding), default=None),
        )

    actual = running_totals(
        make_df_from_tuples(
            spark, facts, "key string, at long, amount long"
        ).withColumn("latest", col("at")),
        make_df_from_tuples(spark, probes, "key string, at long"),
        keys=["key"],
        totals={"amount": F.sum, "latest": F.max},
        block=block,
    )
    schema = "key string, at long, amount long, latest long"
    assert_same_rows(
        actual,
        make_df_from_tuples(
            spark, (compute_expected_row(*probe) for probe in probes), schema
        ),
    )


def test_range_join_counts_each_interval_at_exactly_its_covered_positions(spark):
    intervals = [
        ("a", first, last, first * 100 + last + 1)
        for first in range(20)
        for last in range(first, 20)
    ]
    partial_totals = range_join_totals(
        make_df_from_tuples(
            spark, intervals, "key string, first long, last long, weight long"
        ),
        make_df_from_tuples(
            spark,
            [(key, pos, pos) for key in "ab" for pos in range(22)],
            "key string, at long, position long",
        ),
        key="key",
        totals={"weight": F.sum},
    )
    actual = {
        pos: total or 0
        for pos, total in partial_totals.groupBy("position").sum("weight").collect()
    }
    assert actual == {
        pos: sum(weight for _, first, last, weight in intervals if first <= pos <= last)
        for pos in range(22)
    }
