"""Tests for the models: accuracy on held-out data, data leakage and edge-case input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lakewarden.functions.times import DAY
from lakewarden.models.addresses import behaviour_clusters, classify_addresses
from lakewarden.models.forecast import forecast_volume
from lakewarden.models.injection import classify_paths
from lakewarden.models.login_habits import login_anomalies
from lakewarden.models.routes import route_templates
from lakewarden.queries import health, inputs, learning
from lakewarden.sources.extracts import read_extract
from tests.comparison import assert_same_rows, run_sql
from tests.samples import START, event, make_df, index_by_key, records, success

CLUSTER_FEATURES = """
SELECT src_ip, [
    count(*), count(*) FILTER (source = 'auth' AND outcome = 'failure'),
    count(*) FILTER (source = 'firewall' AND outcome = 'deny'), count(DISTINCT dst_port) FILTER (source = 'firewall'),
    count(*) FILTER (source = 'web'), count(*) FILTER (source = 'web' AND http_status >= 400)
] AS counts
FROM security_events GROUP BY src_ip
"""


def query_as_dict(sql: str, data_dir: str) -> dict:
    return dict(row.values() for row in records(run_sql(sql, data_dir)))


def compute_roc_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    positive, negative = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (1, 0)
    )
    assert min(len(positive), len(negative)) >= 50
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_ip_classifier_meets_auc_threshold_on_test_set(spark, large_dir):
    labels = query_as_dict("SELECT src_ip, malicious FROM ip_verdicts", large_dir)
    rows = index_by_key(learning.malicious_ip_classifier(spark, large_dir), "src_ip")
    assert set(rows) == set(query_as_dict(CLUSTER_FEATURES, large_dir))
    assert (
        compute_roc_auc(
            [
                (row["score"], labels[ip])
                for ip, row in rows.items()
                if row["subset"] == "test"
            ]
        )
        >= 0.85
    )


def test_injection_classifier_meets_f1_threshold_on_test_set(spark, large_dir):
    labels = query_as_dict(
        "SELECT http_path, max(injection) FROM path_verdicts GROUP BY http_path",
        large_dir,
    )
    held_out = index_by_key(
        learning.injection_path_classifier(spark, large_dir).where("subset = 'test'"),
        "http_path",
    )
    pairs = [(row["predicted"], labels[path]) for path, row in held_out.items()]
    assert len(pairs) >= 100 and 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.85


@pytest.mark.parametrize(
    ("classify", "table", "label"),
    [
        (classify_addresses, "ip_verdicts", "malicious"),
        (classify_paths, "path_verdicts", "injection"),
    ],
)
def test_scores_are_independent_of_test_labels_and_row_order(
    spark, awkward_dir, classify, table, label
):
    events = inputs.events(spark, awkward_dir)
    verdicts = read_extract(spark, awkward_dir, table)
    flipped_label = when(
        col("reviewed_at") >= learning.TRAIN_BEFORE, 1 - col(label)
    ).otherwise(col(label))
    scores = classify(events, verdicts, learning.TRAIN_BEFORE).toArrow()

    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in records(scores)
    )
    shuffled_inputs = events.repartition(5), verdicts.withColumn(
        label, flipped_label
    ).repartition(3)
    assert_same_rows(classify(*shuffled_inputs, learning.TRAIN_BEFORE), scores)


def test_anomaly_scores_rank_malicious_ips_higher(spark, large_dir):
    rows = sorted(
        records(learning.ip_anomaly_scores(spark, large_dir)),
        key=lambda row: (-row["score"], row["src_ip"]),
    )
    assert [row["score_position"] for row in rows] == list(range(1, len(rows) + 1))
    assert compute_roc_auc([(row["score"], row["malicious"]) for row in rows]) >= 0.8


def test_every_ip_gets_finite_anomaly_score_on_edge_case_data(spark, awkward_dir):
    rows = index_by_key(learning.ip_anomaly_scores(spark, awkward_dir), "src_ip")
    counts = query_as_dict(
        "SELECT src_ip, count(*) FROM security_events GROUP BY src_ip", awkward_dir
    )
    assert {
        ip: row["event_count"]
        for ip, row in rows.items()
        if math.isfinite(row["score"])
    } == counts


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, data_dir):
    counts = query_as_dict(CLUSTER_FEATURES, data_dir)
    rows = index_by_key(learning.ip_behaviour_clusters(spark, data_dir), "src_ip")
    assert set(rows) == set(counts) and {
        row["cluster_id"] for row in rows.values()
    } == set(range(6))

    points = np.log1p([counts[ip] for ip in rows])
    cluster_ids = np.array([row["cluster_id"] for row in rows.values()])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert [row["distance"] for row in rows.values()] == pytest.approx(
        assigned_distances, abs=1e-8
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_distinct_points_than_k_yields_one_cluster_each(spark, kinds):
    events = [
        event(src_ip=f"{prefix}{size}")
        for prefix in "ab"
        for size in range(1, kinds + 1)
        for _ in range(size)
    ]
    clusters = behaviour_clusters(make_df(spark, events)).drop("src_ip").distinct()
    assert sorted(map(tuple, clusters.collect())) == [
        (i + 1, i, pytest.approx(0, abs=1e-9)) for i in range(kinds)
    ]


def test_forecast_beats_baseline_without_data_leakage(spark, large_dir):
    forecast = health.volume_forecast(spark, large_dir)
    rows = records(forecast)
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert len(rows) == 144 and errors["forecast"] <= 0.9 * errors["baseline"]

    start = inputs.AS_OF - 14 * DAY
    cutoff = inputs.AS_OF - 2 * DAY
    train_only_forecast = forecast_volume(
        inputs.events(spark, large_dir).where(col("event_ts") < cutoff),
        start,
        cutoff,
        inputs.AS_OF,
    )
    assert_same_rows(train_only_forecast.drop("actual"), forecast.drop("actual"))


def test_forecast_counts_empty_hours_as_zero(spark, awkward_dir):
    sql = "SELECT source, date_trunc('hour', event_ts) AS hour, count(*) AS events FROM security_events GROUP BY ALL"
    counts = {
        key: row["events"]
        for key, row in index_by_key(
            run_sql(sql, awkward_dir), "source", "hour"
        ).items()
    }
    rows = index_by_key(
        health.volume_forecast(spark, awkward_dir), "source", "hour_start"
    )
    assert len(rows) == 144
    for key, row in rows.items():
        train_count = sum(
            count
            for (source, hour), count in counts.items()
            if source == key[0] and 3 <= hour.day <= 14
        )
        assert (row["actual"], row["baseline"]) == (
            counts.get(key, 0),
            pytest.approx(train_count / 288),
        )
        assert 0 <= row["forecast"] < math.inf


def test_route_templates_are_learned_and_single_client_paths_stay_unknown(spark):
    slugs = [f"{first}-{second}" for first in "ghij" for second in "klmn"] + ["g-k"] * 3
    paths = [f"/blog/{slug}" for slug in slugs] + [
        "/blog/archive",
        "/order/17?b=1&a=2",
        "/img/0a1b2c.png",
        "/facade",
    ]
    visits = [
        event(http_path=path, http_status=200, src_ip=client)
        for path in paths
        for client in "xyz"
    ]
    templates = route_templates(
        make_df(spark, visits + [event(http_path="/.env", http_status=200)] * 50)
    )
    assert {row.template: row.is_known for row in templates.collect()} == {
        "/blog/{name}": True,
        "/blog/archive": True,
        "/order/{number}?a&b": True,
        "/img/{id}.png": True,
        "/facade": True,
        "/.env": False,
    }


@pytest.mark.parametrize(("probes", "status"), [(8, 404), (1000, 404), (1000, 200)])
def test_scanner_probes_stay_unknown_and_do_not_merge_known_endpoints(
    spark, probes, status
):
    endpoints = [
        f"/api/{name}" for name in ("users", "orders", "items", "search", "login")
    ]
    probe_paths = [f"/api/try{i}" for i in range(probes)]
    visits = [
        event(http_path=path, http_status=200, src_ip=f"c{client}")
        for path in endpoints
        for client in range(50)
    ]
    templates = route_templates(
        make_df(
            spark,
            visits
            + [event(http_path=path, http_status=status) for path in probe_paths],
        )
    )
    actual = {row.template: row.is_known for row in templates.collect()}
    assert actual == dict.fromkeys(endpoints, True) | dict.fromkeys(probe_paths, False)


def test_every_request_maps_to_exactly_one_template(spark, data_dir):
    templates = index_by_key(
        learning.request_path_templates(spark, data_dir), "template"
    )
    requests = run_sql(
        "FROM security_events WHERE source = 'web' AND http_path IS NOT NULL", data_dir
    )
    assert sum(row["requests"] for row in templates.values()) == requests.num_rows


def test_unusual_login_is_flagged_only_for_account_with_stable_baseline(spark):
    days = [START - day * DAY for day in range(1, 31)]
    history = [
        success(day, user_name="ada", src_ip="10.0.0.1", host="desk") for day in days
    ]
    history += [
        success(day, user_name="bo", src_ip=f"{day.day}.{day.month}.0.1", host="desk")
        for day in days
    ]
    new_logins = [
        success(event_id="usual", user_name="ada", src_ip="10.0.0.1", host="desk"),
        success(event_id="strange", user_name="ada", host="desk"),
        success(event_id="traveller", user_name="bo", host="desk"),
        success(event_id="newcomer", user_name="cy", host=None),
    ]
    scored = index_by_key(
        login_anomalies(make_df(spark, history + new_logins * 2), START), "event_id"
    )
    assert [event_id for event_id, row in scored.items() if row["is_anomalous"]] == [
        "strange"
    ]
    assert (
        scored["usual"]["score"]
        == scored["newcomer"]["score"]
        == 0
        < scored["traveller"]["score"]
    )


def test_every_login_after_baseline_period_is_scored(spark, data_dir):
    logins_sql = """SELECT DISTINCT event_id, event_ts, user_name, src_ip, host FROM security_events
        WHERE source = 'auth' AND outcome = 'success' AND user_name IS NOT NULL AND event_ts >= '2025-03-10'"""
    expected = run_sql(logins_sql, data_dir)
    scored = learning.account_login_anomalies(spark, data_dir).where(
        "score BETWEEN 0 AND 1000"
    )
    assert_same_rows(scored.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        learning.malicious_ip_classifier,
        learning.injection_path_classifier,
        learning.ip_behaviour_clusters,
        learning.ip_anomaly_scores,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
