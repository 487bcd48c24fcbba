"""Tests that sketch estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from lakewarden.queries import health
from tests.comparison import run_sql
from tests.samples import at, event, index_by_key, records, write_extracts


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write more distinct IPs and lags than the sketches can track exactly, with IPs near the heavy-hitter thresholds."""
    rng = Random(5)
    ips = ["busy"] * 40_000 + ["just in"] * 1200 + ["just out"] * 599
    ips += [str(rng.randrange(10**5)) for _ in range(120_000 - len(ips))]
    minute_offsets = [rng.choice([0, 1, 7]) * 24 * 60 for _ in ips]
    rows = [
        event(at(t), src_ip=ip, kafka_ts=at(t, rng.expovariate(0.1)))
        for ip, t in zip(ips, minute_offsets)
    ]
    return write_extracts(tmp_path_factory.mktemp("crowded"), security_events=rows)


@pytest.fixture(params=["small_dir", "awkward_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def events(data_dir: str, columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in records(run_sql(f"SELECT {columns} FROM security_events", data_dir))
    ]


def test_approx_distinct_ip_counts_are_within_five_percent(spark, folder):
    daily_ips = defaultdict(list)
    for day, source, ip in events(folder, "event_ts::DATE, source, src_ip"):
        daily_ips[day, source].append(ip)
        daily_ips[day, "all"].append(ip)

    estimates = index_by_key(
        health.approx_distinct_ips(spark, folder), "event_date", "source"
    )
    assert set(estimates) == set(daily_ips)
    for (day, source), row in estimates.items():
        assert row["row_count"] == len(daily_ips[day, source])
        for column, days in (("ips_day", 1), ("ips_7d", 7), ("ips_to_date", math.inf)):
            window_ips = (
                daily_ips[key]
                for key in daily_ips
                if key[1] == source and 0 <= (day - key[0]).days < days
            )
            exact_count = len(set().union(*window_ips))
            assert abs(row[column] - exact_count) <= max(0.05 * exact_count, 2)


def test_heavy_hitters_include_all_at_one_percent_and_none_below_half_percent(
    spark, folder
):
    rows = events(folder, "source, src_ip")
    counts = Counter(rows)
    source_totals = Counter(source for source, _ in rows)

    heavy_hitters = index_by_key(
        health.heavy_hitter_ips(spark, folder), "source", "src_ip"
    )
    assert {
        key for key, count in counts.items() if count * 100 >= source_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row["source_rows"] == source_totals[key[0]]
        assert (
            abs(row["estimated_rows"] - counts[key])
            <= 0.005 * row["source_rows"]
            <= counts[key]
        )


def test_lag_percentiles_are_within_rank_error(spark, folder):
    lags_by_host = defaultdict(list)
    for host, lag in events(folder, "host, epoch_us(kafka_ts) - epoch_us(event_ts)"):
        lags_by_host[host].append(lag)

    estimates = index_by_key(health.ingest_lag_percentiles(spark, folder), "host")
    assert set(estimates) == set(lags_by_host)
    for host, row in estimates.items():
        sorted_lags = sorted(lags_by_host[host])
        size = len(lags_by_host[host])
        assert (row["row_count"], row["min_lag_us"], row["max_lag_us"]) == (
            size,
            sorted_lags[0],
            sorted_lags[-1],
        )
        for percentile in (50, 95, 99):
            low = math.floor((percentile / 100 - 0.002) * size)
            high = math.ceil((percentile / 100 + 0.002) * size)
            assert (
                sorted_lags[max(low, 1) - 1]
                <= row[f"p{percentile}_us"]
                <= sorted_lags[min(high, size) - 1]
            )
