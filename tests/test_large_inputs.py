"""Large tables are shuffled once, into as many tasks as they need, and lose no row on the way."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.operators import partitioning
from fleetlens.plans.costs import jobs as costs
from fleetlens.plans.metrics import archive as metric_archive
from fleetlens.plans.metrics import collector, history
from fleetlens.plans.metrics import jobs as metrics
from fleetlens.plans.sizing import jobs as sizing
from fleetlens.plans.usage import jobs as usage
from fleetlens.plans.warehouse.jobs import save_report_views
from fleetlens.sources import tables
from fleetlens.sources.folders import Location
from fleetlens.sources.layout import Layout
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs as streaming
from tests.builders import (
    make_archive_row,
    make_archive_series,
    march_time,
    make_df,
    make_listing,
    make_rate,
    sample,
)
from tests.compare import assert_matches_sql, get_input_files, get_physical_plan, tuples


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """The plan of everything that is written to a table or a checkpoint during the test."""
    seen, frames = [], type(spark.range(0))
    writer = Layout.writer
    checkpoint = frames.checkpoint

    def noted(rows):
        seen.append(get_physical_plan(rows))
        return rows

    monkeypatch.setattr(
        Layout, "writer", lambda layout, rows: writer(layout, noted(rows))
    )
    monkeypatch.setattr(frames, "checkpoint", lambda rows: checkpoint(noted(rows)))
    return seen


def get_shuffle_partition_counts(key: str, plan: str) -> list[int]:
    """The number of tasks of each shuffle by this key alone."""
    return [
        int(n)
        for n in re.findall(rf"Exchange hashpartitioning\({key}#\d+, (\d+)\)", plan)
    ]


def make_skewed_samples(hour: int = 0, **columns) -> list[dict]:
    """A sample each from 300 machines, and 200 from a hot one."""
    ordinary = [
        sample(f"i-{n}", march_time(26, hour), n % 90, **columns) for n in range(300)
    ]
    return ordinary + [
        sample("clone", march_time(26, hour), n % 50, **columns) for n in range(200)
    ]


def test_each_key_is_on_one_side_of_the_split(spark):
    keys = [f"k{n}" for n in range(500)] + ["hot", None] * 500
    rows = make_df(spark, [(key,) for key in keys], "key string")
    hot, others = map(tuples, partitioning.split_hot_keys(rows, "key", 8))
    assert {("hot",), (None,)} <= set(hot) and not set(hot) & set(others)
    assert len(others) > 450 and len(hot) + len(others) == len(keys)


def test_landing_sizes_its_tasks_by_the_rows_that_may_meet(
    spark, data, output_dir, plans, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 25)
    streaming.stream_land_samples(
        spark, data.add(metric_samples=make_skewed_samples()), output_dir
    )
    data.add(metric_samples=make_skewed_samples(hour=1) + make_skewed_samples()[:25])
    landed = streaming.stream_land_samples(spark, data.path, output_dir)
    assert get_shuffle_partition_counts("instance_id", plans[-1]) == [
        max(22, spark.sparkContext.defaultParallelism)
    ]
    assert_matches_sql(landed, data.path, "stream_land_samples")


def test_repeats_are_found_in_the_shuffle_that_accepts_samples(
    spark, data, warehouse, plans
):
    rows = [
        row
        for day in (28, 27, 27)
        for row in make_skewed_samples(received_at=march_time(day))
    ]
    counts = metrics.validate_samples(
        spark, data.add(metric_samples=rows), warehouse.location.path
    )
    assert (
        len(get_shuffle_partition_counts("instance_id", plans[0])) == 1
        and "Join" not in plans[-1]
    )
    assert_matches_sql(counts, data.path, "validate_samples")
    accepted = tuples(
        warehouse.table("accepted_samples").read(), "received_at", "n_deliveries"
    )
    assert accepted == [(march_time(27), 3)] * 300 + [(march_time(27), 12)] * 50
    repeats = tuples(warehouse.table("quarantined_samples").read(), "received_at")
    assert repeats == [(march_time(27),)] * 650 + [(march_time(28),)] * 500
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.fixture
def fleet(spark, data, monkeypatch) -> str:
    """Overlapping runs of 60 machines, of which one is hot, in an archive that needs 20 tasks."""
    labels = {"instancetags": "app:shop", "cpucreditbalance": 0.5}
    rows = [
        row
        for n in range(60)
        for day, values in [(22, [70] * 10), (25, [n] * 50 + [2 * n])]
        for row in make_archive_series(
            f"i-{n}", march_time(21), values, run_day=day, **labels
        )
    ]
    offers = [
        make_rate("r1", "m5.large", 1.0),
        make_rate("r2", "m5.small", 0.5, vcpu=1),
    ]
    data.add(metric_archive=rows + rows[:61] * 30, price_list=offers, network_docs=[])
    region = {"location_name": offers[0]["location_name"], "region_code": "us-east-1"}
    data.add(region_names=[region])
    n_rows = partitioning.estimate_rows(
        read_table(spark, data.path, "metric_archive"), 5
    )
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", n_rows * 3 // 20)
    return data.path


PER_MACHINE_JOBS = [
    sizing.savings_by_account,
    sizing.idle_machines,
    usage.correlated_machines,
    usage.app_coincident_peak,
    costs.cost_by_tag,
    usage.credit_exhaustion,
    costs.daily_cost_changes,
    usage.spiky_machines,
    usage.sustained_cpu_peak,
]


@pytest.mark.parametrize("job", PER_MACHINE_JOBS)
def test_the_archive_is_shuffled_once_into_the_tasks_that_it_needs(
    spark, fleet, plans, job
):
    result = job(spark, fleet)
    reading = next(
        plan for plan in [*plans, get_physical_plan(result)] if "file_path" in plan
    )
    (n_tasks,) = get_shuffle_partition_counts("instanceid", reading)
    assert n_tasks >= 20
    assert_matches_sql(result, fleet, job.__name__)


UPSERT_JOBS = [streaming.stream_network_rates, streaming.stream_period_maxima]


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_a_batch_merges_only_its_own_machines(
    spark, data, output_dir, plans, monkeypatch, job
):
    def deliver(machines: str, value: int, *hours: int):
        ways = [(hour, way) for hour in hours for way in ("NetworkIn", "NetworkOut")]
        rows = [
            sample(name, march_time(26, hour), value, way)
            for name in machines
            for hour, way in ways
        ]
        plans.clear()
        return job(spark, data.add(metric_samples=rows), output_dir)

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 4)
    deliver("abcdef", 5, 0, 1)
    assert len(plans) == 2
    deliver("uvwxyz", 5, 0, 1)
    assert "LeftAnti" in plans[-1] and plans[-1].count("Exchange hashpartitioning") == 1
    deliver("abu", 9, 1, 2)
    assert_matches_sql(deliver("abcq", 7, 0, 1), data.path, job.__name__)
    assert_matches_sql(deliver("abcq", 1, 0, 1), data.path, job.__name__)


def test_stored_and_new_runs_meet_in_one_shuffle(spark, fleet, plans):
    merged = metrics.upsert_metrics(spark, fleet)
    assert (
        len(get_shuffle_partition_counts("instanceid", plans[-1])) == 1
        and "FullOuter" not in plans[-1]
    )
    assert_matches_sql(merged, fleet, "upsert_metrics")


def test_earlier_runs_are_copied_in_one_pass(spark, data, warehouse, plans):
    def copy(row: dict):
        archive = read_table(spark, data.add(metric_archive=[row]), "metric_archive")
        history.store_archive_as_runs(warehouse, archive)
        return spark.table("fleet.metrics")

    (first,) = get_input_files(
        copy(make_archive_row("a", march_time(21), 1, run_day=22))
    )
    assert re.findall(r"\w*Exchange", plans[-1]) == ["BroadcastExchange"]
    copy(make_archive_row("a", march_time(21), 2))
    stored = copy(make_archive_row("b", march_time(21), 3))
    assert first in get_input_files(stored) and tuples(stored, "cpuutilization") == [
        (1,),
        (2,),
        (3,),
    ]


def test_each_regional_run_is_given_only_its_own_samples(spark, data, monkeypatch):
    zones = {"a": "us-east-1a", "b": "us-east-1b", "c": "eu-west-1a"}
    data.add(
        instance_listings=[
            make_listing(name, march_time(20), az=zone) for name, zone in zones.items()
        ],
        metric_samples=[sample(name, march_time(27), 10) for name in "abcd"],
    )
    collect_run, given = collector.collect_run, {}

    def noting(samples, machines, run_time, collection):
        given[collection.region] = tuples(samples, "instance_id")
        return collect_run(samples, machines, run_time, collection)

    monkeypatch.setattr(collector, "collect_run", noting)
    stored = metrics.collect_regions_at_once(spark, data.path)
    assert given == {"eu-west-1": [("c",)], "us-east-1": [("a",), ("b",)]}
    assert tuples(stored, "region_code", "n_rows") == [
        ("eu-west-1", 1),
        ("us-east-1", 2),
    ]


def test_the_tables_behind_the_views_are_landed_without_a_shuffle(spark, fleet, plans):
    reports = save_report_views(spark, fleet)
    (landing,) = (plan for plan in plans if "humanreadabletimestamp" in plan)
    assert "Exchange" not in landing
    assert reports.filter("report_name = 'p95_report'").count() == 60


def test_period_statistics_shuffle_an_ordinary_machine_once(spark, data):
    statistics = metrics.period_statistics(
        spark, data.add(metric_samples=make_skewed_samples() * 2)
    )
    assert (
        len(get_shuffle_partition_counts("instance_id", get_physical_plan(statistics)))
        == 1
    )
    assert_matches_sql(statistics, data.path, "period_statistics")


def test_a_migration_plan_observes_the_fleet_in_one_shuffle(spark, data, fleet, plans):
    planned = sizing.fleet_migration_plan(spark, data.add(limit_checks=[]))
    (n_tasks,) = get_shuffle_partition_counts(
        "instanceid", next(plan for plan in plans if "file_path" in plan)
    )
    assert n_tasks >= 20 and tuples(planned, "hours") == [(25.5,)] * 60


def test_a_backtest_sizes_the_tasks_of_both_its_readings(spark, fleet):
    replayed = sizing.backtest_downsizing(spark, fleet)
    assert (
        sum(
            n_tasks >= 20
            for n_tasks in get_shuffle_partition_counts(
                "instanceid", get_physical_plan(replayed)
            )
        )
        == 2
    )
    assert_matches_sql(replayed, fleet, "backtest_downsizing")


def get_shuffle_write_bytes(spark) -> int:
    """All that the session has written to shuffles so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


NOTE_BYTES = 80_000


@pytest.fixture
def long_tags(data) -> str:
    """A machine with a long note among its tags in 400 half hours, and two without tags."""
    # The note is made up for the test: random, so that it does not compress.
    note = random.Random(0).randbytes(NOTE_BYTES // 2).hex()
    runs = [
        ("a", 22, march_time(10), f"note:{note} | app:old"),
        ("a", 25, march_time(12), f"note:{note} | app:shop"),
        ("b", 25, march_time(12), ""),
        ("c", 25, march_time(12), None),
    ]
    rows = [
        row
        for name, day, start, tags in runs
        for row in make_archive_series(
            name, start, [1] * 200, run_day=day, instancetags=tags
        )
    ]
    offer = make_rate("r1", "m5.large", 1.0)
    region = {"location_name": offer["location_name"], "region_code": "us-east-1"}
    return data.add(
        metric_archive=rows, price_list=[offer], region_names=[region], network_docs=[]
    )


TAG_JOBS = [
    sizing.idle_machines,
    usage.app_coincident_peak,
    usage.correlated_machines,
    costs.cost_by_tag,
]


@pytest.mark.parametrize("job", TAG_JOBS)
def test_long_tags_are_not_shuffled_with_every_half_hour(spark, long_tags, job):
    before = get_shuffle_write_bytes(spark)
    assert_matches_sql(job(spark, long_tags), long_tags, job.__name__)
    assert get_shuffle_write_bytes(spark) - before < 40 * NOTE_BYTES


def test_the_loads_of_applications_are_summed_in_the_tasks_that_they_need(spark, fleet):
    plan = get_physical_plan(usage.app_coincident_peak(spark, fleet))
    (n_tasks,) = get_shuffle_partition_counts(
        r"accountid#\d+, app#\d+, block", plan.replace("L, ", ", ")
    )
    assert n_tasks >= 20


def test_the_percentile_view_shuffles_no_long_tags_with_every_half_hour(
    spark, long_tags
):
    direct = sizing.p95_report(spark, long_tags)
    before = get_shuffle_write_bytes(spark)
    reports = save_report_views(spark, long_tags)
    saved = tuples(reports.filter("report_name = 'p95_report'"), *direct.columns)
    assert get_shuffle_write_bytes(spark) - before < 40 * NOTE_BYTES
    assert len(saved) == 4 and saved == tuples(direct)


def test_the_percentile_view_has_the_tasks_that_its_table_needs(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 800)
    saved = save_report_views(spark, fleet).filter("report_name = 'p95_report'")
    direct = sizing.p95_report(spark, fleet)
    (n_tasks,) = get_shuffle_partition_counts("instanceid", get_physical_plan(saved))
    assert n_tasks >= 20 and tuples(saved, *direct.columns) == tuples(direct)


def test_a_migration_plan_sizes_its_pools_without_all_options(
    spark, data, fleet, plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    planned = sizing.fleet_migration_plan(spark, data.add(limit_checks=[]))
    (improving,) = (plan for plan in plans if "FlatMapCoGroups" in plan)
    assert not re.search(r"Exchange hashpartitioning\(name#\d+, pool#", improving)
    assert (
        len(get_shuffle_partition_counts("accountid", get_physical_plan(planned))) == 1
    )
    assert tuples(planned, "instanceid") == sorted((f"i-{n}",) for n in range(60))


def count_scan_tasks(spark, data_dir: str) -> int:
    return read_table(spark, data_dir, "metric_archive").rdd.getNumPartitions()


MACHINE_WINDOW_JOBS = [
    usage.credit_exhaustion,
    costs.daily_cost_changes,
    usage.spiky_machines,
    usage.sustained_cpu_peak,
]


@pytest.mark.parametrize("job", MACHINE_WINDOW_JOBS)
def test_a_very_large_archive_is_read_in_small_parts(spark, fleet, monkeypatch, job):
    session = spark.newSession()
    job(session, fleet)
    assert count_scan_tasks(session, fleet) == 1
    monkeypatch.setattr(metric_archive, "tasks_for_rows", lambda *_: 201)
    result = job(session, fleet)
    assert count_scan_tasks(session, fleet) >= 6
    assert_matches_sql(result, fleet, job.__name__)


def test_the_size_of_scans_that_the_user_chose_stands(spark, settings):
    settings({partitioning.MAX_PARTITION_BYTES_CONF: "64m"})
    partitioning.tune_scan_partition_size(spark, 1_000, 5)
    assert spark.conf.get(partitioning.MAX_PARTITION_BYTES_CONF) == "64m"


def test_large_scans_that_the_user_chose_feed_a_shuffle_without_buffers(
    spark, fleet, plans, settings, monkeypatch
):
    settings({partitioning.MAX_PARTITION_BYTES_CONF: "128m"})
    monkeypatch.setattr(metric_archive, "tasks_for_rows", lambda *_: 230)
    changes = costs.daily_cost_changes(spark, fleet)
    assert get_shuffle_partition_counts("instanceid", plans[0]) == [200]
    assert_matches_sql(changes, fleet, "daily_cost_changes")


def write_numbers_file(spark, path, rows_per_group: int):
    """4,000 rows in one file."""
    pq.write_table(pa.table({"n": range(4_000)}), path, row_group_size=rows_per_group)
    return spark.read.schema("n long").parquet(str(path))


@pytest.mark.parametrize(
    ("scan_bytes", "wanted", "given"),
    [
        ("100", 800, 800),
        ("100b", 800, 800),
        ("1k", 800, 200),
        ("1GB", 800, 200),
        ("1g", 50, 50),
    ],
)
def test_a_shuffle_gets_fewer_tasks_only_if_that_saves_memory(
    spark, tmp_path, settings, scan_bytes, wanted, given
):
    settings({partitioning.MAX_PARTITION_BYTES_CONF: scan_bytes})
    rows = write_numbers_file(spark, tmp_path / "numbers.parquet", rows_per_group=10)
    assert partitioning.cap_shuffle_partitions(rows, wanted) == given


def test_a_large_row_group_feeds_a_shuffle_without_buffers(spark, fleet, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2)
    spiky = usage.spiky_machines(session, fleet)
    assert session.conf.get(partitioning.MAX_PARTITION_BYTES_CONF) == "10"
    assert get_shuffle_partition_counts("instanceid", get_physical_plan(spiky)) == [200]
    session.conf.unset(partitioning.MAX_PARTITION_BYTES_CONF)
    assert_matches_sql(spiky, fleet, "spiky_machines")


def test_row_groups_are_read_from_parquet_files_only(spark, tmp_path):
    write_numbers_file(spark, tmp_path / "numbers.parquet", rows_per_group=1_500)
    (tmp_path / "numbers.csv").write_text("n\n1\n")
    folder = Location(spark, str(tmp_path))
    assert (folder / "numbers.parquet").row_groups() == [1_500, 1_500, 1_000]
    assert (folder / "numbers.csv").row_groups() == []


def test_an_archive_that_compresses_well_gets_the_tasks_that_its_rows_need(
    spark, data, monkeypatch
):
    steady = [
        row
        for n in range(400)
        for row in make_archive_series(f"i-{n}", march_time(21), [3] * 50)
    ]
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1_000)
    held = usage.sustained_cpu_peak(spark, data.add(metric_archive=steady))
    assert get_shuffle_partition_counts("instanceid", get_physical_plan(held)) == [
        max(60, spark.sparkContext.defaultParallelism)
    ]
    assert_matches_sql(held, data.path, "sustained_cpu_peak")


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_a_backlog_writes_each_folder_once(spark, data, warehouse, monkeypatch, job):
    monkeypatch.setattr(tables, "DEFAULT_FILES_PER_BATCH", "1")
    for name in "abc":
        ways = ("NetworkIn", "NetworkOut")
        data.add(metric_samples=[sample(name, march_time(26), 5, way) for way in ways])
    assert_matches_sql(
        job(spark, data.path, warehouse.location.path), data.path, job.__name__
    )
    table = warehouse.table(job.__name__.removeprefix("stream_"))
    assert table.has_finished("batch-0") and not table.has_finished("batch-1")


def test_wide_rows_are_merged_in_more_tasks(spark, data, plans, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 25)
    maxima = streaming.stream_period_maxima(
        spark, data.add(metric_samples=make_skewed_samples())
    )
    (n_tasks,) = get_shuffle_partition_counts(r"day#\d+, hour#\d+, bucket", plans[-1])
    assert n_tasks >= 48
    assert_matches_sql(maxima, data.path, "stream_period_maxima")
