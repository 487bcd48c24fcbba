"""Find scanners with similar port sets, using MinHash LSH followed by an exact Jaccard check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from lakewarden.functions import kinds
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import stored

# Two sets with Jaccard similarity 0.7 collide in at least one band 99.7% of the time; at 0.1 it is 0.005%.
_BANDS, _HASHES_PER_BAND = 48, 6
_TILE_ROWS = 500


def port_sets(events: DataFrame, min_ports: int) -> DataFrame:
    """Return the sorted distinct `ports` and their hash, `set_id`, for each IP with at least `min_ports`."""
    ip_ports = (
        events.where(kinds.is_connection() & isnotnull("dst_port"))
        .select("src_ip", "dst_port")
        .distinct()
    )
    sets = ip_ports.groupBy("src_ip").agg(
        sort_array(collect_list("dst_port")).alias("ports")
    )
    return sets.where(size("ports") >= min_ports).withColumn(
        "set_id", unhex(md5(col("ports").cast("string")))
    )


def find_similar_sets(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return pairs of distinct port sets (`set_a` < `set_b`) that reach `min_jaccard`, with their exact similarity."""
    signatures = stored(_lsh_signatures(sets), "port-set-signatures")
    buckets = signatures.select(
        "set_id", "signature", posexplode("signature").alias("band", "value")
    ).select(
        struct("band", "value").alias("bucket"),
        "set_id",
        F.slice("signature", 1, col("band")).alias("earlier"),
    )
    shared_buckets = stored(
        buckets.groupBy("bucket").count().where(col("count") > 1), "shared-buckets"
    )
    buckets = stored(
        buckets.join(shared_buckets, "bucket", "left_semi"), "port-set-buckets"
    )
    join_sides = buckets.toDF("bucket", "set_a", "earlier_a"), buckets.toDF(
        "bucket", "set_b", "earlier_b"
    )
    # Deduplicate pairs by keeping each one only in the first band in which it collides.
    has_earlier_collision = array_contains(
        zip_with("earlier_a", "earlier_b", lambda a, b: a == b), True
    )
    matches = _tiled_join(*join_sides, "bucket").where(
        (col("set_a") < col("set_b")) & ~has_earlier_collision
    )
    candidates = matches.select("set_a", "set_b")

    intersection_size = col("shared_ports")
    return (
        candidates.join(
            sets.select(col("set_id").alias("set_a"), col("ports").alias("ports_a")),
            "set_a",
        )
        .join(
            sets.select(col("set_id").alias("set_b"), col("ports").alias("ports_b")),
            "set_b",
        )
        .withColumn(
            "shared_ports", size(array_intersect("ports_a", "ports_b")).cast("long")
        )
        .withColumn(
            "jaccard",
            intersection_size / (size("ports_a") + size("ports_b") - intersection_size),
        )
        .where(col("jaccard") >= min_jaccard)
        .select("set_a", "set_b", "shared_ports", "jaccard")
    )


def find_similar_scanners(
    events: DataFrame, min_jaccard: float = 0.7, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs of scanner IPs with identical or similar port sets.

    Similarity is computed on deduplicated sets and only the result is expanded to IP pairs, so
    many IPs running the same tool need no more comparisons than a single one.
    """
    scanners = stored(port_sets(events, rules.port_scan_threshold), "scanners")
    distinct_sets = stored(
        scanners.drop("src_ip").dropDuplicates(["set_id"]), "port-sets"
    )
    self_pairs = distinct_sets.select(
        "set_id", "set_id", size("ports").cast("long"), lit(1.0)
    )
    set_pairs = stored(
        find_similar_sets(distinct_sets, min_jaccard).union(self_pairs), "set-pairs"
    )

    ips_by_set = scanners.select("set_id", "src_ip")
    pairs = stored(
        _tiled_join(set_pairs, ips_by_set.toDF("set_a", "one"), "set_a"), "half-pairs"
    )
    pairs = _tiled_join(pairs, ips_by_set.toDF("set_b", "other"), "set_b")
    return pairs.where(
        (col("set_a") != col("set_b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("ip_a"),
        greatest("one", "other").alias("ip_b"),
        "shared_ports",
        "jaccard",
    )


def _lsh_signatures(sets: DataFrame) -> DataFrame:
    """Compute each set's `signature`: one hash of the MinHash values per band, in band order."""
    # Repartition for parallelism: the sets are small on disk, but every port is hashed hundreds of times.
    repartitioned = sets.repartition(
        sets.sparkSession.sparkContext.defaultParallelism, "set_id"
    )
    ports = repartitioned.select("set_id", explode("ports").alias("port"))
    min_hashes = (
        F.min(xxhash64("band", lit(hash_index), "port"))
        for hash_index in range(_HASHES_PER_BAND)
    )
    return (
        ports.withColumn("band", explode(sequence(lit(1), lit(_BANDS))))
        .groupBy("set_id", "band")
        .agg(xxhash64(*min_hashes).alias("value"))
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("band", "value")))["value"].alias(
                "signature"
            )
        )
    )


def _tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Equi-join materialised DataFrames, salting both sides to spread hot keys over all tasks in square tiles.

    The partition count is fixed, because Spark would derive it from the small input rather than the join output.
    """

    def count_tiles(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / _TILE_ROWS).alias(output_col))

    grid_sizes = count_tiles(left, "rows").join(count_tiles(right, "columns"), key)
    grid_sizes = stored(
        grid_sizes.where(col("rows") * col("columns") > 1), "crowded-keys"
    )
    join_keys = [key, "row", "column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid_size = df.join(grid_sizes, key, "left").fillna(1, ["rows", "columns"])
        replica_index = explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
            replica_col
        )
        salted = with_grid_size.select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"{salt_col}s").alias(salt_col),
            replica_index,
        )
        return salted.repartition(num_partitions, *join_keys).hint("merge")

    return (
        salt_and_replicate(left, "row", "column")
        .join(salt_and_replicate(right, "column", "row"), join_keys)
        .drop("row", "column")
    )
