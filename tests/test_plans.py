"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from lakewarden.queries import (
    dashboard,
    detection,
    health,
    hunting,
    ingestion,
    investigation,
    marts,
    upkeep,
)


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query) -> str:
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_bruteforce_detection_pushes_down_filters_prunes_columns_and_shuffles_once(
    plan_of,
):
    plan = plan_of(detection.detect_bruteforce)
    assert (
        "EqualTo(source,auth)" in plan
        and "EqualTo(outcome,failure)" in plan
        and "http_path" not in plan
    )
    assert "partial_count" in plan and plan.count("hashpartitioning") == 1


def test_injection_detection_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(detection.detect_sqli)


def test_validation_parses_each_message_once(plan_of):
    assert plan_of(ingestion.valid_events).count("from_json(StructField(event_id") == 1


def test_events_are_partially_deduplicated_before_shuffle(plan_of):
    plan = plan_of(dashboard.volume_pivot)
    assert re.search(r"row_number\(\), 1, Partial", plan) and "http_path" not in plan


def test_latest_alerts_query_avoids_global_sort(plan_of):
    plan = plan_of(dashboard.latest_alerts)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_event_scan_prunes_partitions_by_date_and_source(plan_of):
    (partition_filters,) = re.findall(
        r"PartitionFilters: (.*)", plan_of(upkeep.event_partition_scan)
    )
    assert all(
        predicate in partition_filters
        for predicate in (">= 2025-03-08", "<= 2025-03-10", "= auth")
    )


@pytest.mark.parametrize(
    "query",
    [
        investigation.attack_chains,
        hunting.sliding_bruteforce,
        hunting.new_login_sources,
    ],
)
def test_time_range_queries_avoid_joins(plan_of, query):
    assert "Join" not in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        detection.threshold_sweep,
        health.schema_drift_report,
        health.late_event_audit,
        hunting.bruteforce_then_success,
        hunting.encoded_sqli,
        hunting.similar_scanners,
        investigation.alert_context,
        investigation.alert_reputation,
        marts.alert_checks,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_of(query)
    )
