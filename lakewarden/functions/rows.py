"""Helpers for set aggregates, deduplication, Bloom filter joins, unions, expensive columns and literal rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    collect_set,
    explode_outer,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

# Maximum Bloom filter size in 64-bit words. The false positive rate is under 4% for up to 30 million keys.
_FILTER_WORDS = 1 << 22
# Beyond this many keys, the false positive rate reaches about 50% and the filter is not worth an extra scan.
MOST_FILTER_KEYS = 32 * _FILTER_WORDS


def collect_sorted_set(col: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into a sorted array."""
    return sort_array(collect_set(col))


def exact_count_distinct(col: Column | str) -> Column:
    """Return an exact distinct count aggregate that, unlike `count_distinct`, also works in streaming queries."""
    return size(collect_set(col)).cast("long")


def explode_constant_rows(rows: Iterable[Sequence], schema_ddl: str) -> Column:
    """Return a generator that repeats each input row once per constant row. `schema_ddl` is a DDL column list."""
    constants = array(
        *(struct(*map(lit, row)).cast(f"struct<{schema_ddl}>") for row in rows)
    )
    return inline(constants.cast(f"array<struct<{schema_ddl}>>"))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like `withColumn`, but block predicate pushdown on it.

    Spark would otherwise inline the expression into every downstream filter and evaluate each copy.
    Filters on a generator's output are not pushed down, so the expression is wrapped in one.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the row number limit before the shuffle (a partial `WindowGroupLimit`), so
    a heavily skewed key shuffles only one row per input partition.
    """
    ranked_df = df.withColumn(
        "copy_no", row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked_df.where(F.col("copy_no") == 1).drop("copy_no")


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are broadcast as a Bloom filter whose size is bounded regardless of the key count. Use this to
    prefilter a large table before an exact join with a batch.
    """
    return df.join(*_build_bloom_filter(keys_df, key_cols), "semi")


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return df.join(*_build_bloom_filter(keys_df, key_cols), "anti")


def nullify_bloom_misses(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Keep all rows, but null out `cols` in those that `bloom_semi_join` would drop, to reduce shuffle size."""
    bloom_df, join_condition = _build_bloom_filter(keys_df, key_cols)
    masked_cols = {
        name: when(isnotnull(bloom_df["_bits"]), F.col(name)) for name in cols
    }
    return (
        df.join(bloom_df, join_condition, "left")
        .withColumns(masked_cols)
        .drop(bloom_df["_word"], bloom_df["_bits"])
    )


def _build_bloom_filter(
    keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast DataFrame of 64-bit words, and the join condition for membership."""
    key_hash = xxhash64(*key_cols)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_df), (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as a job's step results, without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        explode_constant_rows(rows, schema_ddl)
    )
