"""Tests comparing sketch estimates with exact results computed in plain Python."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest

from fleetlens.plans.metrics import jobs
from tests.builders import InputDataDir, march_time, make_listing, sample
from tests.compare import (
    get_input_files,
    group_by_key,
    read_input_records,
    percentile,
    records,
    run_reference_sql,
    tuples,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Build a skewed dataset too large for any sketch to be exact, with a third of its rows on one ID."""
    rng = Random(5)
    input_dir = InputDataDir(tmp_path_factory.mktemp("crowded"))
    instance_ids = (
        ["clone"] * 20_000 + ["one-percent"] * 600 + ["under-half-a-percent"] * 299
    )
    instance_ids += [
        f"i-{rng.randrange(30_000)}" for _ in range(60_000 - len(instance_ids))
    ]
    rows = [
        sample(instance_id, march_time(rng.randint(25, 26)), rng.expovariate(0.1))
        for instance_id in instance_ids
    ]
    for part in range(4):
        input_dir.add(metric_samples=rng.sample(rows[part::4], 15_000))
    return input_dir.add(instance_listings=[make_listing("clone", march_time(20))])


@pytest.fixture(params=["realistic", "awkward", "crowded"])
def data_dir(request, data_dirs, crowded_dir) -> str:
    return data_dirs.get(request.param, crowded_dir)


def get_sorted_values(samples: list[dict]) -> list[float]:
    return sorted(row["sample_value"] for row in samples)


def test_fleet_percentiles_rank_error_is_within_one_percent(spark, data_dir):
    latest_listings = run_reference_sql(data_dir, "latest_listings")
    instance_types = {
        row["instance_id"]: row["instance_type"] for row in latest_listings
    }
    groups = group_by_key(
        run_reference_sql(data_dir, "usable_samples"),
        lambda row: (instance_types.get(row["instance_id"]), row["metric_name"]),
    )
    rows = records(jobs.fleet_percentiles_approx(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        values = get_sorted_values(groups[row["instance_type"], row["metric_name"]])
        assert (row["n_samples"], row["max_value"]) == (len(values), values[-1])
        for p in (50, 95, 99):
            assert (
                percentile(values, p - 1)
                <= row[f"approx_p{p}"]
                <= percentile(values, p + 1)
            )


def test_rolling_p95_rank_error_is_within_two_percent(spark, data_dir):
    daily_samples = group_by_key(
        run_reference_sql(data_dir, "cpu_samples"),
        lambda row: (row["instance_id"], row["sampled_at"].date()),
    )
    rows = tuples(jobs.rolling_p95_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(daily_samples)
    for instance_id, day, n_samples, peak, p95 in rows:
        window = (
            daily_samples.get((instance_id, day - timedelta(offset)), [])
            for offset in range(5)
        )
        values = get_sorted_values([row for samples in window for row in samples])
        assert (n_samples, peak) == (len(values), values[-1])
        assert percentile(values, 93) <= p95 <= percentile(values, 97)


@pytest.mark.parametrize("committed", [False, True])
def test_rolling_p95_merges_late_samples_exactly_once(
    spark, tmp_path, output_dir, stop_at_write, committed
):
    old_dir = InputDataDir(tmp_path / "old").add(
        metric_samples=[
            sample("a", march_time(24), 1),
            sample("a", march_time(25), 70),
            sample("b", march_time(25), 5),
        ]
    )
    new_dir = InputDataDir(tmp_path / "new").add(
        metric_samples=[
            sample("a", march_time(25), 99),
            sample("a", march_time(29), 10),
            sample("a", march_time(30), 20),
        ]
    )
    unchanged_file, _ = get_input_files(
        jobs.rolling_p95_approx(spark, old_dir, output_dir)
    )
    with stop_at_write(1, committed):
        jobs.rolling_p95_approx(spark, new_dir, output_dir)
    for input_dir in (new_dir, old_dir, new_dir):
        rolling_df = jobs.rolling_p95_approx(spark, input_dir, output_dir)
    assert unchanged_file in get_input_files(rolling_df)
    assert [row[2:4] for row in tuples(rolling_df)] == [
        (1, 1),
        (3, 99),
        (3, 99),
        (2, 20),
        (1, 5),
    ]


def test_active_machine_count_error_is_within_five_percent(spark, data_dir):
    def truncate_to_hour(row: dict):
        return row["sampled_at"].replace(minute=0, second=0, microsecond=0)

    samples = run_reference_sql(data_dir, "usable_samples")
    samples_by_window = {
        **group_by_key(samples, lambda row: ("hour", truncate_to_hour(row))),
        **group_by_key(
            samples, lambda row: ("day", truncate_to_hour(row).replace(hour=0))
        ),
        ("all", None): samples,
    }
    rows = tuples(jobs.active_machines_approx(spark, data_dir))
    assert len(rows) == len(samples_by_window)
    for grain, start, n_samples, estimate in rows:
        exact_count = len(
            {row["instance_id"] for row in samples_by_window[grain, start]}
        )
        assert n_samples == len(samples_by_window[grain, start])
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_heavy_reporters_include_all_heavy_hitters_and_exclude_infrequent_ids(
    spark, data_dir
):
    counts = Counter(
        map(itemgetter("instance_id"), read_input_records(data_dir, "metric_samples"))
    )
    total = counts.total()
    rows = tuples(jobs.heavy_reporters_approx(spark, data_dir))
    assert {row[0] for row in rows} >= {
        instance_id for instance_id, n in counts.items() if 100 * n >= total
    }
    for instance_id, estimate, total_rows in rows:
        assert 200 * counts[instance_id] >= total == total_rows
        assert estimate == pytest.approx(counts[instance_id], abs=0.005 * total)
