"""What the two classifiers share: the split by review time, and repeatable scoring."""

import warnings
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lakewarden.sources.scratch import cached

_MAX_ITERATIONS = 25
# Every iteration is a job, so a small training set is kept in few tasks.
_MIN_EXAMPLES_PER_TASK = 20_000


def split_by_review_time(first_review: Column, train_before: datetime) -> Column:
    """`train`, `test` or `unlabelled`. Splitting by time tests a model on what was judged after it was trained."""
    subset = when(first_review < train_before, "train").when(
        first_review.isNotNull(), "test"
    )
    return subset.otherwise("unlabelled").alias("subset")


def fit_and_score(
    rows: DataFrame,
    training: DataFrame,
    with_features: Callable[[DataFrame], DataFrame],
    regularisation: float,
) -> DataFrame:
    """Fit a logistic regression to the `label` of the training rows, and add `score` and `predicted` to `rows`.

    `with_features` adds the vector column `features` to either frame. Without examples of both labels
    there is nothing to learn, so it warns and gives all rows the smoothed base rate.
    """
    examples, positives = training.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < positives < examples:
        tasks = min(
            examples // _MIN_EXAMPLES_PER_TASK + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        regression = LogisticRegression(
            family="binomial",
            regParam=regularisation,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        with cached(
            with_features(training.repartition(tasks)).select("features", "label")
        ) as prepared:
            rows = regression.fit(prepared).transform(with_features(rows))
        # Rounded, so that the order in which partitions are summed does not show.
        score = F.round(vector_to_array("probability")[1], 6)
    else:
        warnings.warn(
            f"{positives} of {examples} training labels are positive; every row gets one score",
            stacklevel=2,
        )
        score = lit((positives + 1) / (examples + 3))
    return rows.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
