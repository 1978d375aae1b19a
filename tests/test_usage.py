"""Tests for usage clustering, CPU forecasting and change point detection."""

from datetime import date
from operator import itemgetter
from random import Random
from statistics import fmean

import numpy as np
import pytest

from fleetlens.plans.usage import jobs
from tests.builders import make_archive_series, march_time, make_listing, sample
from tests.compare import group_by_key, percentile, records, run_reference_sql, tuples


def get_readings_by_machine(data_dir: str) -> dict[str, list[dict]]:
    readings = [
        row
        for row in run_reference_sql(data_dir, "period_rows")
        if row["cpu"] is not None
    ]
    return group_by_key(readings, itemgetter("instanceid"))


def office_day(step: int) -> float:
    """Return CPU usage at half-hour offset `step` from Tuesday, 11 March: high in weekday office hours."""
    return 45.0 if 16 <= step % 48 < 36 and (step // 48 + 1) % 7 < 5 else 10.0


def test_clusters_converge_and_outperform_mean_cpu_quantile_baseline(spark, data_dir):
    expected = {}
    for instance_id, rows in get_readings_by_machine(data_dir).items():
        rows_by_hour = group_by_key(rows, lambda row: row["period_time"].hour)
        if len(rows_by_hour) == 24:
            expected[instance_id] = [
                fmean(row["cpu"] for row in rows_by_hour[hour]) for hour in range(24)
            ]
    cluster_rows = tuples(jobs.usage_clusters(spark, data_dir))
    instance_ids, profiles, labels, distances = map(np.array, zip(*cluster_rows))
    assert list(instance_ids) == sorted(expected)
    assert np.allclose(
        profiles, [expected[instance_id] for instance_id in instance_ids]
    )
    assert set(labels) == {1, 2, 3, 4, 5, 6}

    def compute_centroid_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[assignments == cluster].mean(axis=0) for cluster in range(6)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    indices = np.arange(len(instance_ids))
    centroid_distances = compute_centroid_distances(labels - 1)
    assert np.allclose(distances, centroid_distances[indices, labels - 1])
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98
    quantile_bins = (
        np.argsort(np.argsort(profiles.mean(axis=1), kind="stable"))
        * 6
        // len(instance_ids)
    )
    assert (distances**2).sum() <= (
        compute_centroid_distances(quantile_bins)[indices, quantile_bins] ** 2
    ).sum() + 1e-6


def test_forecast_outperforms_mean_baseline_on_holdout_day(spark, data_dir):
    history = {
        instance_id: (
            [r["cpu"] for r in rows if r["period_time"] < march_time(24)],
            rows,
        )
        for instance_id, rows in get_readings_by_machine(data_dir).items()
    }
    forecasts = records(jobs.forecast_cpu(spark, data_dir))
    by_machine = group_by_key(forecasts, itemgetter("instanceid"))
    assert set(by_machine) == {
        instance_id
        for instance_id, (train_cpu, _) in history.items()
        if len(train_cpu) >= 96
    }
    for instance_id, rows in by_machine.items():
        train_cpu, readings = history[instance_id]
        actual = {row["period_time"]: row["cpu"] for row in readings}
        assert sorted(r["period_time"] for r in rows) == [
            march_time(24, minute=30 * n) for n in range(48)
        ]
        assert all(row["actual_cpu"] == actual.get(row["period_time"]) for row in rows)
        assert all(0 <= row["forecast_cpu"] <= 100 for row in rows)
        assert rows[0]["baseline_cpu"] == pytest.approx(fmean(train_cpu))

    def compute_mae(column: str) -> float:
        rows_with_actuals = [row for row in forecasts if row["actual_cpu"] is not None]
        return fmean(abs(row[column] - row["actual_cpu"]) for row in rows_with_actuals)

    assert compute_mae("forecast_cpu") <= 0.8 * compute_mae("baseline_cpu")


def test_forecast_captures_weekend_seasonality_without_data_leakage(spark, data):
    data.add(
        metric_archive=make_archive_series(
            "a", march_time(11), map(office_day, range(11 * 48))
        )
    )
    data.add(metric_archive=make_archive_series("a", march_time(24), [99] * 48))
    for day in (22, 24):
        forecast_df = jobs.forecast_cpu(spark, data.path, date(2025, 3, day))
        expected = [office_day((day - 11) * 48 + step) for step in range(48)]
        assert [
            cpu for _, cpu in tuples(forecast_df, "period_time", "forecast_cpu")
        ] == expected


def test_change_points_distinguish_sustained_shifts_from_seasonality_and_spikes(
    spark, data
):
    rng = Random(2)
    offset_fns = {
        "cyclic": lambda step: 0,
        "spiky": lambda step: 50 * (step % 37 == 0),
        "short-burst": lambda step: 40 * (300 <= step < 312),
        "up": lambda step: 20 * (step >= 400),
        "down-twice": lambda step: 45 - 30 * (step >= 200) - 15 * (step >= 500),
        "growing": lambda step: step / 15,
    }
    for instance_id, offset_fn in offset_fns.items():
        values = [
            office_day(step) + offset_fn(step) + rng.uniform(-2, 2)
            for step in range(672)
        ]
        data.add(
            metric_archive=make_archive_series(instance_id, march_time(11), values)
        )
    data.add(metric_archive=make_archive_series("new", march_time(24), [5, None, 90]))

    results = {
        row["instanceid"]: row
        for row in records(jobs.load_change_points(spark, data.path))
    }
    assert {
        instance_id: row["change_kind"] for instance_id, row in results.items()
    } == {
        **dict.fromkeys(["cyclic", "spiky", "short-burst", "new"], "none"),
        **dict.fromkeys(["up", "down-twice"], "step"),
        "growing": "drift",
    }
    for instance_id, step, shift, n_changes in [
        ("up", 400, 20, 1),
        ("down-twice", 500, -15, 2),
    ]:
        assert (
            abs(
                (
                    results[instance_id]["regime_start"]
                    - march_time(11, minute=30 * step)
                ).total_seconds()
            )
            <= 3600
        )
        assert results[instance_id]["shift_cpu"] == pytest.approx(shift, abs=1.5)
        assert results[instance_id]["n_changes"] == n_changes
    assert (
        results["down-twice"]["regime_p95_cpu"]
        < 50
        < results["down-twice"]["overall_p95_cpu"]
    )


def test_current_regime_is_last_segment_after_two_change_points(spark, data):
    rng = Random(3)
    patterns = [(10, 70, 10), (10, 70, 25), (70, 10, 70), (10, 25, 70)]
    for pattern in patterns:
        values = [level + rng.uniform(-1, 1) for level in pattern for _ in range(224)]
        data.add(
            metric_archive=make_archive_series(str(pattern), march_time(11), values)
        )
    result_df = jobs.load_change_points(spark, data.path)
    columns = [
        "instanceid",
        "n_changes",
        "change_kind",
        "regime_periods",
        "regime_p95_cpu",
    ]
    assert tuples(result_df, *columns) == [
        (str(pattern), 2, "step", 224, pytest.approx(pattern[-1], abs=1))
        for pattern in sorted(patterns)
    ]


def test_regime_statistics_match_readings_since_last_change_point(spark, data_dir):
    readings_by_machine = get_readings_by_machine(data_dir)
    rows = records(jobs.load_change_points(spark, data_dir))
    assert sorted(row["instanceid"] for row in rows) == sorted(readings_by_machine)
    for row in rows:
        readings, regime_start = (
            readings_by_machine[row["instanceid"]],
            row["regime_start"],
        )
        earlier_cpu = [
            reading["cpu"]
            for reading in readings
            if reading["period_time"] < regime_start
        ]
        regime_cpu = [
            reading["cpu"]
            for reading in readings
            if reading["period_time"] >= regime_start
        ]
        assert (
            bool(earlier_cpu)
            == (row["n_changes"] > 0)
            == (row["change_time"] is not None)
        )
        assert (row["regime_periods"], row["regime_peak_cpu"]) == (
            len(regime_cpu),
            max(regime_cpu),
        )
        assert row["regime_p95_cpu"] == percentile(regime_cpu, 95)
        assert row["overall_p95_cpu"] == percentile(regime_cpu + earlier_cpu, 95)
        assert row["earlier_avg_cpu"] == (
            pytest.approx(fmean(earlier_cpu)) if earlier_cpu else None
        )


def test_listing_is_effective_for_48_hours_or_until_superseded(spark, data):
    timestamps = [
        march_time(24, 23),
        march_time(25),
        march_time(26),
        march_time(28),
        march_time(28, second=1e-6),
    ]
    data.add(
        metric_samples=[
            sample("a", timestamp, cpu) for cpu, timestamp in enumerate(timestamps)
        ],
        instance_listings=[
            make_listing("a", march_time(day), instance_type=f"on-{day}")
            for day in (25, 26)
        ],
    )
    usage_df = jobs.usage_by_type_in_effect(spark, data.path)
    assert [
        instance_type
        for _, instance_type in tuples(usage_df, "max_cpu", "instance_type")
    ] == [
        None,
        "on-25",
        "on-26",
        "on-26",
        None,
    ]
