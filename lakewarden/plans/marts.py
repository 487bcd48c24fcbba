"""Transformation layer: staging views, the alert fact table and the two marts derived from it."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakewarden.functions.rows import union_all
from lakewarden.operators.alerts import (
    Alerts,
    daily_alerts,
    build_fact_from_staged,
    stage_alerts,
    threat_ranking,
)
from lakewarden.operators.checks import run_checks
from lakewarden.session import run_concurrently
from lakewarden.sources import tables
from lakewarden.sources.lake import Lake

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


class ModelResult(NamedTuple):
    """Build and validation result for a view or mart. Counts are None if the model was skipped."""

    model: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


def read_alerts(lake: Lake) -> Alerts:
    """Read the three alert tables from the lake."""
    return Alerts(*map(lake.read, tables.ALERT_TABLES))


def register_staging_views(staged: Mapping[str, DataFrame]) -> None:
    """Register the staged alerts as temporary views for `spark.sql`."""
    for name, df in staged.items():
        df.createOrReplaceTempView(name)


def build_fact(lake: Lake, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the alert fact table and return the persisted result."""
    return lake.replace(tables.ALERT_FACT, build_fact_from_staged(staged.values()))


@contextmanager
def rebuilding(lake: Lake, staged: Mapping[str, DataFrame]) -> Iterator[None]:
    """Stage all three marts and swap them in when the block exits. On failure, the existing marts are kept."""
    with lake.replacing() as stage:
        fact = stage(tables.ALERT_FACT, build_fact_from_staged(staged.values()))
        run_concurrently(
            lake.spark,
            *(partial(stage, table, df) for table, df in _derive_marts(fact).items())
        )
        yield


def build_all(lake: Lake, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the staging views and overwrite the three marts. Return the views and persisted marts by name."""
    with rebuilding(lake, staged):
        register_staging_views(staged)
    return {**staged, **{mart.name: lake.read(mart) for mart in tables.MARTS}}


def build_and_test(
    lake: Lake, alerts: Alerts | None = None, gated: bool = False
) -> list[ModelResult]:
    """Build and test each model. `alerts` defaults to the lake's alert tables.

    With `gated`, a model is built only if all upstream models passed; otherwise it is left unchanged.
    """
    staged = stage_alerts(alerts or read_alerts(lake))
    if not gated:
        return _validate_models(build_all(lake, staged))

    results = []
    for layer in _build_layers(lake, staged):
        results += _validate_models(layer)
        if any(result.status == FAILED for result in results):
            break
    built_models = {result.model for result in results}
    return results + [
        ModelResult(mart.name, SKIPPED)
        for mart in tables.MARTS
        if mart.name not in built_models
    ]


def _build_layers(
    lake: Lake, staged: Mapping[str, DataFrame]
) -> Iterator[Mapping[str, DataFrame]]:
    """Lazily build each layer in dependency order and yield its models by name."""
    register_staging_views(staged)
    yield staged
    fact = build_fact(lake, staged)
    yield {tables.ALERT_FACT.name: fact}
    yield lake.replace_all(_derive_marts(fact))


def _derive_marts(fact: DataFrame) -> dict[tables.Table, DataFrame]:
    return {
        tables.DAILY_ALERTS: daily_alerts(fact),
        tables.THREAT_ACTORS: threat_ranking(fact),
    }


def _validate_models(models: Mapping[str, DataFrame]) -> list[ModelResult]:
    """Count rows and run data quality checks. Only one row per model and per check is collected to the driver."""
    model_names = union_all(
        df.select(lit(name).alias("model")) for name, df in models.items()
    )
    row_counts = Counter(dict(model_names.groupBy("model").count().collect()))
    failures = Counter(
        check.model for check in run_checks(models).collect() if not check.passed
    )
    return [
        ModelResult(
            name, FAILED if failures[name] else PASSED, row_counts[name], failures[name]
        )
        for name in models
    ]
