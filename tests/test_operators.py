"""Test generic operators against brute force on skewed data (one key has at least 1/3 of rows)."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, timestamp_seconds
from fleetlens.operators.change_points import detect_last_shift
from fleetlens.operators.components import connected_components
from fleetlens.operators.correlation import find_correlated_pairs, replicate_to_tiles
from fleetlens.operators.dominance import find_dominating_rows
from fleetlens.operators.joins import broadcast_if_small, range_join
from fleetlens.operators.kmeans import kmeans
from fleetlens.operators.packing import best_fit, pack
from fleetlens.operators.percentiles import exact_percentiles
from fleetlens.operators.regression import with_fitted_values
from fleetlens.operators.rows import repeat_rows, top_per_key
from fleetlens.operators.sequences import number_streaks, running_total
from tests.builders import make_df
from tests.compare import group_by_key, percentile, get_physical_plan, records, tuples

KEYS = ["hot", "hot", "a", "b", None]


@pytest.fixture(autouse=True)
def many_tasks(settings):
    """Disable AQE partition coalescing so small inputs span multiple tasks, like large tables."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def random() -> Random:
    return Random(1)


def test_top_per_key(spark):
    df = make_df(
        spark, [("a", 3), ("a", 1), ("a", 2), (None, 5)], "key string, value int"
    )
    top_df = top_per_key(df, ["key"], [desc("value")], 2, "position")
    assert tuples(top_df) == [(None, 5, 1), ("a", 2, 2), ("a", 3, 1)]


def test_rows_are_repeated_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 6, "over": 7}
    repeated_df = repeat_rows(
        make_df(spark, counts.items(), "name string, n bigint"), "n", chunk=3
    )
    assert Counter(name for (name,) in tuples(repeated_df)) == Counter(counts)


def test_running_total_accumulates_across_range_partitions(spark, random):
    rows = [
        (random.choice(KEYS), position, random.randint(0, 9)) for position in range(500)
    ]
    expected = set()
    for group_rows in group_by_key(rows, lambda row: row[0]).values():
        prefix_sums = list(accumulate(amount for _, _, amount in group_rows))
        expected |= {
            (*row, total, prefix_sums[-1])
            for row, total in zip(group_rows, prefix_sums)
        }
    shuffled_df = make_df(
        spark, random.sample(rows, 500), "key string, place int, amount int"
    )
    totals = tuples(running_total(shuffled_df, ["key"], ["place"], "amount"))
    assert len(totals) == 500 and set(totals) == expected


def test_new_streak_starts_when_continuation_predicate_fails(spark):
    df = make_df(
        spark, [("a", n) for n in (1, 2, 4, 5, 9)] + [("b", 10)], "key string, n int"
    )
    streaks_df = number_streaks(
        df, ["key"], "n", lambda lag: col("n") == lag("n") + 1, "no"
    )
    assert [streak_id for *_, streak_id in tuples(streaks_df)] == [1, 1, 2, 2, 3, 1]


def test_exact_percentiles_skip_nulls(spark, random):
    rows = [
        (random.choice(KEYS), random.choice([None, *range(60)])) for _ in range(900)
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = {("blank", None, None, None, None)}
    for key, group_rows in group_by_key(rows, lambda row: row[0]).items():
        values = [value for _, value in group_rows if value is not None]
        expected.add(
            (key, *(percentile(values, percent) for percent in percentiles.values()))
        )
    values = make_df(spark, [*rows, ("blank", None)], "key string, value int")
    assert (
        set(tuples(exact_percentiles(values, ["key"], "value", percentiles)))
        == expected
    )


def test_range_join_matches_events_to_all_containing_intervals(spark, random):
    events = [(random.choice("ab"), second) for second in range(-40, 40)]
    intervals = [
        ("a", -35, -10),
        ("a", -10, 25),
        ("a", 20, 21),
        ("b", 0, 0),
        ("c", -40, 40),
    ]
    joined_df = range_join(
        make_df(spark, events, "key string, second int").withColumn(
            "time", timestamp_seconds("second")
        ),
        make_df(spark, intervals, "key string, start bigint, end bigint").selectExpr(
            "key", "start", "start * 1000000 AS span_start", "end * 1000000 AS span_end"
        ),
        "key",
        "time",
        block_seconds=10,
    )
    assert tuples(joined_df, "key", "second", "start") == sorted(
        (key, second, start)
        for key, second in events
        for interval_key, start, end in intervals
        if key == interval_key and start <= second < end
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_below_size_threshold(spark, max_bytes, join):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 100


def test_connected_components_handles_chain_star_and_self_loop(spark, random, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain = random.sample(range(120), 120)
    leaves = range(200, 300)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in leaves), (400, 400)]
    roots_df = connected_components(
        make_df(spark, random.sample(edges * 2, 440), "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 120)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert tuples(roots_df) == expected


def test_dominating_rows_match_pairwise_comparison(spark, random):
    rows = [
        (random.choice("aab"), n, *random.choices(range(1, 8), k=3)) for n in range(150)
    ]
    rows.append(("alone", 0, 1, 1, 1))
    expected = []
    for group, name, cost, x, y in rows:
        dominating = sorted(
            (c, -a, -b, n)
            for g, n, c, a, b in rows
            if g == group
            and c <= cost
            and a >= x
            and b >= y
            and (c, a, b) != (cost, x, y)
        )
        expected.append(
            (group, name, len(dominating), dominating[0][-1] if dominating else None)
        )
    offers_df = make_df(spark, rows, "g string, name int, cost int, x int, y int")
    result_df = find_dominating_rows(offers_df, "g", "name", "cost", ["x", "y"])
    assert tuples(
        result_df, "g", "name", "n_better", col("best.name").alias("b")
    ) == sorted(expected)


def test_fitted_values_match_least_squares_with_redundant_features(spark, random):
    groups = {
        "plain": [
            (random.random(), random.random(), random.random()) for _ in range(20)
        ],
        "constant": [(random.random(), 0.1, random.random()) for _ in range(9)],
        "collinear": [(x, 3 * x + 1, random.random()) for x in (0.1, 0.5, 0.7, 2.0)],
        "single": [(1.0, 2.0, 3.0)],
        **{
            f"alike-{n}": [(0.1 * n, 0.7, random.random()) for _ in range(45)]
            for n in range(9)
        },
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    random.shuffle(rows)
    points_df = make_df(spark, rows, "key string, a double, b double, y double")
    fitted_df = with_fitted_values(
        points_df, ["key"], [col("a"), col("b")], col("y"), "fit"
    )
    for group_rows in group_by_key(records(fitted_df), lambda row: row["key"]).values():
        design = np.array([[1, row["a"], row["b"]] for row in group_rows])
        expected = (
            design
            @ np.linalg.lstsq(design, [row["y"] for row in group_rows], rcond=1e-9)[0]
        )
        assert [row["fit"] for row in group_rows] == pytest.approx(expected)


def test_correlated_pairs_are_found_across_tiles(spark, random):
    def make_series(offset: float, noise: float) -> dict[int, float]:
        return {
            t: offset + t % 7 + random.gauss(0, noise)
            for t in random.sample(range(40), 25)
        }

    series_by_name = {
        f"m{n:02d}": make_series(random.choice([0, 1e7]), n % 3) for n in range(24)
    }
    # This series varies only at a timestamp unique to it, so it is constant over every overlap.
    series_by_name["flat"] = dict.fromkeys(range(40), 0.1) | {99: 50.0}
    expected = {}
    for (a, left), (b, right) in combinations(sorted(series_by_name.items()), 2):
        x, y = np.array([(left[t], right[t]) for t in left.keys() & right.keys()]).T
        if len(x) >= 15 and np.ptp(x) and np.ptp(y) and np.corrcoef(x, y)[0, 1] >= 0.8:
            expected[a, b, len(x)] = np.corrcoef(x, y)[0, 1]

    rows = [
        ("g", name, list(points), list(points.values()))
        for name, points in series_by_name.items()
    ]
    rows.append(("other", *rows[0][1:]))
    schema = "key string, name string, time array<bigint>, value array<double>"
    pairs_df = find_correlated_pairs(
        make_df(spark, rows, schema), ["key"], 15, 0.8, series_per_tile=4
    )
    actual = tuples(pairs_df.drop("key"))
    assert len(actual) == len(expected) > 20
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_series_are_replicated_only_to_overlapping_tiles(spark):
    times = [list(range(10 * n, 10 * n + 30)) for n in range(200)]
    rows = [
        ("g", f"m{n}", time, [float(t % 7) for t in time])
        for n, time in enumerate(times)
    ]
    series_df = make_df(
        spark, rows, "key string, name string, time array<bigint>, value array<double>"
    )
    assert (
        replicate_to_tiles(series_df, ["key"], 15, series_per_tile=4).count()
        == 200 + 2 * 49
    )
    assert (
        find_correlated_pairs(series_df, ["key"], 15, 0.8, series_per_tile=4).count()
        == 199
    )


def test_change_point_matches_exhaustive_least_squares_search(spark, random):
    times = sorted(random.sample(range(90), 70))
    slots = [time % 4 for time in times]
    # A monotonic series equals its moving median except at the edges, so flatten both edges.
    values = sorted(30.0 * (time >= 40) + random.random() for time in times)
    values[:2], values[-2:] = [values[2]] * 2, [values[-3]] * 2

    def fit_step(start: int) -> tuple[float, int, float]:
        design = np.column_stack([np.eye(4)[slots], np.arange(70) >= start])
        coefficients, (squared_error,), *_ = np.linalg.lstsq(design, values)
        return squared_error, start, coefficients[-1]

    _, start, step_size = min(map(fit_step, range(10, 61)))
    rows = [(times, slots, values), ([0], [3], [1.0]), (times, slots, [7.0] * 70)]
    series_df = make_df(
        spark, rows, "time array<bigint>, slot array<int>, value array<double>"
    )
    shift = detect_last_shift(*map(col, series_df.columns), min_shift=5, min_points=10)
    assert tuples(series_df.select(shift.alias("shift")), "shift.*") == [
        *[(0, 0, None, "none")] * 2,
        (1, start, pytest.approx(step_size), "step"),
    ]


@given(st.lists(st.integers(0, 12), max_size=30))
def test_best_fit_respects_capacity_and_leaves_no_mergeable_bins(sizes):
    sizes.sort(reverse=True)
    bins = group_by_key(zip(best_fit(sizes, 10), sizes), lambda pair: pair[0]).values()
    loads = [sum(size for _, size in items) for items in bins]
    assert all(load <= 10 or len(items) == 1 for load, items in zip(loads, bins))
    assert all(a + b > 10 for a, b in combinations(loads, 2))


def test_pack_merges_underfilled_bins_across_shards(spark, random):
    sizes = [0.0, 0.1, 0.7, 2.0, 5.0, 6.5, 10.0, 14.0]
    rows = [(random.choice("aab"), n, random.choice(sizes)) for n in range(300)]
    rows += [("tiny", n, 0.01) for n in range(100)]
    items_df = make_df(spark, rows, "key string, name int, load double")
    packed_rows = tuples(
        pack(items_df, ["key"], "name", "load", 10.0, items_per_shard=12)
    )
    assert [row[:3] for row in packed_rows] == sorted(rows)
    for group_rows in group_by_key(packed_rows, lambda row: row[0]).values():
        bins = group_by_key(group_rows, lambda row: row[3])
        loads = {bin_id: sum(row[2] for row in items) for bin_id, items in bins.items()}
        assert sorted(bins) == list(range(1, len(bins) + 1))
        assert all(
            load <= 10 + 1e-9 or len(bins[bin_id]) == 1
            for bin_id, load in loads.items()
        )
        assert all(a + b >= 10 - 1e-6 for a, b in combinations(loads.values(), 2))


@pytest.mark.parametrize("n_copies, k, sizes", [(40, 3, [1, 1, 40]), (1, 6, [1, 1, 1])])
def test_kmeans_produces_no_empty_clusters(spark, n_copies, k, sizes):
    vectors = [[5.0, 5.0]] * n_copies + [[0.0, 10.0], [10.0, 0.0]]
    points_df = make_df(spark, enumerate(vectors), "name int, vector array<double>")
    assignments = records(kmeans(points_df, "name", "vector", k))
    counts = Counter(row["cluster_no"] for row in assignments)
    assert sorted(counts) == [1, 2, 3] and sorted(counts.values()) == sizes
    assert {row["distance"] for row in assignments} == {0.0}
