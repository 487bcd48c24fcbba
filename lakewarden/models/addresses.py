"""Behavioural classification, anomaly scoring and clustering of source IPs. The address itself is never a feature."""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
    zip_with,
)

from lakewarden.functions import kinds
from lakewarden.functions.http import url_decode_twice, matches_signature
from lakewarden.functions.times import MINUTE
from lakewarden.models.logistic import split_by_review_time, fit_and_score
from lakewarden.operators.ordered import with_global_row_number
from lakewarden.operators.profiles import build_ip_profiles, target_facets
from lakewarden.settings import DEFAULT_RULES, Rules
from lakewarden.sources.scratch import stored

_CLUSTER_COUNTS = (
    "event_count",
    "failed_logins",
    "denied",
    "ports",
    "web_requests",
    "web_errors",
)
_ANOMALY_COUNTS = (
    "event_count",
    "periods_peak",
    "failed_logins",
    "accounts",
    "denied",
    "ports",
    "targets",
    "web_errors",
)
_CLASSIFIER_COUNTS = (
    *_ANOMALY_COUNTS,
    "periods",
    "logins",
    "allowed",
    "web_requests",
    "injections",
)
# K-means stops when no centroid moves further than the tolerance, or at the iteration limit.
_MEANS_TOLERANCE, _MOST_STEPS = 0.005, 50


def aggregate_behaviour(events: DataFrame, **extra_sums: Column) -> DataFrame:
    """Aggregate counts per source IP. `periods` counts active minutes; `periods_peak` is the peak events per minute."""
    sums = {
        "failed_logins": kinds.is_failed_login(),
        "logins": kinds.is_successful_login(),
        "denied": kinds.is_denied_connection(),
        "allowed": kinds.is_allowed_connection(),
        "web_requests": kinds.is_web_request(),
        "web_errors": kinds.is_web_error(),
    }
    return build_ip_profiles(events, MINUTE, target_facets(), sums | extra_sums)


def classify_addresses(
    events: DataFrame,
    verdicts: DataFrame,
    train_before: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score every source IP with a logistic regression trained on the verdicts reviewed before `train_before`."""
    is_injection = matches_signature(
        url_decode_twice(col("http_path")), rules.signatures.values()
    )
    labelled = aggregate_behaviour(
        events, injections=kinds.is_web_request() & is_injection
    ).join(verdicts, "src_ip", "left")
    subset = split_by_review_time(col("reviewed_at"), train_before)
    addresses = stored(
        labelled.select("src_ip", *_CLASSIFIER_COUNTS, subset, "malicious"),
        "address-counts",
    )
    train_df = addresses.where(col("subset") == "train").withColumnRenamed(
        "malicious", "label"
    )
    scored = fit_and_score(
        addresses, train_df, _with_count_features, regularisation=0.01
    )
    return scored.select("src_ip", "subset", "score", "predicted")


def _with_count_features(addresses: DataFrame) -> DataFrame:
    """Add a `features` vector with each count log-scaled and as a fraction of `event_count`."""
    ratios = (
        col(name) / col("event_count")
        for name in _CLASSIFIER_COUNTS
        if name != "event_count"
    )
    return addresses.withColumn(
        "features", array_to_vector(array(*map(log1p, _CLASSIFIER_COUNTS), *ratios))
    )


def anomaly_scores(events: DataFrame) -> DataFrame:
    """Rank source IPs by how far their activity exceeds the mean, without labels or rules.

    The score is the L2 norm of the z-scores of the log counts. Negative z-scores are clipped to
    zero because below-average activity is not suspicious.
    """
    counts = stored(
        aggregate_behaviour(events).select("src_ip", *_ANOMALY_COUNTS), "address-counts"
    )
    log_counts = [log1p(name) for name in _ANOMALY_COUNTS]
    # Round so that floating-point summation order across partitions cannot change a score.
    stats = counts.agg(
        *(array(F.round(avg(x), 6), F.round(stddev_pop(x), 6)) for x in log_counts)
    ).first()
    squared_z_scores = (
        greatest((x - mean) / std, lit(0.0)) ** 2
        for x, (mean, std) in zip(log_counts, stats)
        if std
    )
    scored = counts.select(
        "src_ip", "event_count", sqrt(sum(squared_z_scores, lit(0.0))).alias("score")
    )
    return with_global_row_number(
        scored, "score_position", [desc("score"), asc("src_ip")]
    )


def behaviour_clusters(
    events: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster source IPs with k-means on six log counts, and report each IP's distance to its centroid.

    Most IPs share their feature vector with many others, so only distinct vectors are clustered,
    weighted by their number of IPs.
    """
    point = array(*map(log1p, _CLUSTER_COUNTS))
    addresses = stored(_cluster_counts(events), "address-counts")
    points = (
        addresses.groupBy(*_CLUSTER_COUNTS)
        .agg(count("*").alias("weight"))
        .withColumn("point", point)
    )
    assignments = _k_means(stored(points, "descriptions"), num_clusters, seed)
    assignments, centroids = _fill_empty_clusters(assignments, num_clusters)
    distances = assignments.withColumn("distance", _centroid_distance(centroids))
    return addresses.join(distances, list(_CLUSTER_COUNTS)).select(
        "src_ip", "event_count", "cluster_id", "distance"
    )


def _cluster_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("src_ip").agg(
        count("*").alias("event_count"),
        count_if(kinds.is_failed_login()).alias("failed_logins"),
        count_if(kinds.is_denied_connection()).alias("denied"),
        count_distinct(when(kinds.is_connection(), col("dst_port"))).alias("ports"),
        count_if(kinds.is_web_request()).alias("web_requests"),
        count_if(kinds.is_web_error()).alias("web_errors"),
    )


def _k_means(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run Lloyd's algorithm. Each iteration is one aggregation, and only the centroids are collected."""
    if points.count() <= num_clusters:
        return points.withColumn(
            "cluster_id", row_number().over(Window.orderBy("point")) - 1
        )
    centroids = _init_centroids(points, num_clusters, seed)
    for _ in range(_MOST_STEPS):
        assignments = points.withColumn(
            "cluster_id", _nearest_centroid(centroids)["cluster_id"]
        )
        previous, centroids = centroids, _compute_centroids(assignments)
        if (
            max(
                math.dist(centroid, previous[cluster])
                for cluster, centroid in centroids.items()
            )
            <= _MEANS_TOLERANCE
        ):
            break
    return assignments


def _init_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> dict[int, list[float]]:
    """Initialise centroids with k-means++, using hash-based sampling so the result is independent of partitioning.

    Each point draws an exponential variate with a rate of weight times squared distance; the smallest is selected.
    """
    centroids: dict[int, list[float]] = {}
    for cluster in range(num_clusters):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), lit(cluster), "point"), 12) + 0.5
        ) / 2**52
        rate = col("weight") * (
            _nearest_centroid(centroids)["square"] if centroids else 1
        )
        centroids[cluster] = points.orderBy(rate / log(uniform), "point").first().point
    return centroids


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return a struct of the squared distance (`square`) to the nearest centroid and its `cluster_id`."""

    def distance_struct_sql(cluster: int, centroid: list[float]) -> str:
        squared_distance = " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        return f"struct({squared_distance} AS square, {cluster} AS cluster_id)"

    return expr(
        f"array_min(array({', '.join(distance_struct_sql(*entry) for entry in centroids.items())}))"
    )


def _fill_empty_clusters(
    assignments: DataFrame, num_clusters: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Reseed each empty cluster with the point farthest from its centroid, stopping if all distances are near zero."""
    centroids = _compute_centroids(assignments)
    while 0 < len(centroids) < num_clusters:
        farthest = (
            assignments.withColumn("distance", _centroid_distance(centroids))
            .orderBy(desc("distance"), "point")
            .first()
        )
        if farthest.distance < 1e-8:
            break
        empty_cluster = min(set(range(num_clusters)) - set(centroids))
        new_cluster_id = when(
            col("point") == lit(farthest.point), empty_cluster
        ).otherwise(col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", new_cluster_id)
        centroids = _compute_centroids(assignments)
    return assignments, centroids


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    weight = col("weight")
    centroid = array(
        *(
            F.round(F.sum(log1p(name) * weight) / F.sum(weight), 10)
            for name in _CLUSTER_COUNTS
        )
    )
    return dict(assignments.groupBy("cluster_id").agg(centroid).collect())


def _centroid_distance(centroids: dict[int, list[float]]) -> Column:
    lookup = map_from_arrays(lit(list(centroids)), lit(list(centroids.values()))).cast(
        "map<int,array<double>>"
    )
    squared_diffs = zip_with(
        "point", lookup[col("cluster_id")], lambda x, y: (x - y) ** 2
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
