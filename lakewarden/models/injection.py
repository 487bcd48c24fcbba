"""A SQL injection classifier trained on reviewed request paths, which can also catch attacks that signatures miss."""

from datetime import datetime

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from lakewarden.functions import kinds
from lakewarden.functions.http import url_decode_twice
from lakewarden.models.logistic import split_by_review_time, fit_and_score

_NUM_FEATURES = 2**14


def with_path_features(rows: DataFrame) -> DataFrame:
    """Add `features`: hashed unigrams and bigrams of the word and symbol tokens in the full `http_path`.

    To undo obfuscation, the path is first URL-decoded twice and lower-cased, and numbers are replaced with 0.
    """
    normalised_path = regexp_replace(
        lower(url_decode_twice(col("http_path"))), r"\d+", "0"
    )
    rows = rows.withColumn(
        "tokens", regexp_extract_all(normalised_path, lit(r"\w+|/\*|\*/|--|\S"), 0)
    )
    rows = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(rows)
    rows = rows.withColumn("terms", concat("tokens", "pairs"))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(rows).drop("tokens", "pairs", "terms")


def classify_paths(
    events: DataFrame, reviews: DataFrame, train_before: datetime
) -> DataFrame:
    """Score each distinct requested or reviewed path with a model trained on the reviews before `train_before`."""
    request_paths = events.where(
        kinds.is_web_request() & isnotnull("http_path")
    ).select("http_path")
    paths = (
        request_paths.unionByName(
            reviews.select("http_path", "reviewed_at"), allowMissingColumns=True
        )
        .groupBy("http_path")
        .agg(
            split_by_review_time(F.min("reviewed_at"), train_before),
            count_if(isnull("reviewed_at")).alias("requests"),
        )
    )
    train_df = reviews.where(col("reviewed_at") < train_before).withColumnRenamed(
        "injection", "label"
    )
    scored = fit_and_score(paths, train_df, with_path_features, regularisation=0.05)
    return scored.select("http_path", "subset", "requests", "score", "predicted")
