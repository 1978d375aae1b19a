"""Streams end at the batch result, whatever the order of arrival and wherever they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetlens.streaming import jobs
from fleetlens.streaming.runner import append_batch, get_streaming_table
from tests.awkward import generate_edge_case_tables
from tests.builders import march_time, make_listing, make_rate, sample, make_upload
from tests.compare import assert_matches_sql, get_input_files, run_reference_sql, tuples

# Job: (the table that it streams, the number of tables that it writes in a batch).
STREAMS = {
    jobs.stream_period_maxima: ("metric_samples", 1),
    jobs.stream_land_samples: ("metric_samples", 2),
    jobs.stream_low_cpu_watchlist: ("metric_samples", 3),
    jobs.stream_cpu_alerts: ("metric_samples", 2),
    jobs.stream_network_rates: ("metric_samples", 1),
    jobs.stream_current_inventory: ("instance_listings", 1),
    jobs.stream_network_report: ("speed_tests", 2),
    jobs.stream_limit_alerts: ("limit_checks", 2),
}


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.mark.parametrize("job", STREAMS)
def test_a_stream_survives_a_stop_after_each_of_its_writes(
    spark, data, output_dir, tables, settings, stop_at_write, job
):
    source, n_writes = STREAMS[job]
    settings({"spark.fleetlens.stream.filesPerBatch": "1"})
    static = {"instance_listings", "price_list", "region_names"} - {source}
    data.add(**{name: tables[name] for name in static})
    first, *later = (
        tables[source][start :: n_writes + 1] for start in range(n_writes + 1)
    )
    job(spark, data.add(**{source: first}), output_dir)

    for write, delivery in enumerate(later, 1):
        data.add(**{source: delivery[::2]})
        data.add(**{source: delivery[1::2]})
        with stop_at_write(write, committed=True):
            job(spark, data.path, output_dir)
        result = job(spark, data.path, output_dir)
    assert_matches_sql(result, data.path, job.__name__)


def test_a_replayed_batch_is_appended_once(spark, warehouse):
    table = get_streaming_table(warehouse, "events", "parity", "batch_id")
    for batch_id in (0, 1, 1, 2):
        rows = spark.range(batch_id, batch_id + 1).selectExpr("id", "id % 2 AS parity")
        append_batch(table, rows, batch_id)
    assert tuples(spark.table("fleet.events"), "id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("job", [jobs.stream_period_maxima, jobs.stream_network_rates])
def test_many_batches_write_little_more_than_the_table(
    spark, data, output_dir, settings, job
):
    def samples(machines: str, hour: int, value: int) -> list[dict]:
        ways = ["NetworkIn", "NetworkOut"]
        return [
            sample(name, march_time(26, hour), value, way)
            for name in machines
            for way in ways
        ]

    settings({"spark.fleetlens.stream.filesPerBatch": "1"})
    for hour in range(8):
        late = samples("a", 0, 9) if hour == 7 else []
        redelivered = samples("abcdefgh", hour // 2, 5)
        data.add(metric_samples=samples("abcdefgh", hour, 5) + redelivered + late)
    assert_matches_sql(job(spark, data.path, output_dir), data.path, job.__name__)
    written = sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("part-*")
    )
    assert 64 < written < 64 + 8


def test_a_listing_rewrites_only_its_machines_bucket(spark, data, output_dir, settings):
    settings({"spark.fleetlens.stream.buckets": "4"})
    data.add(
        instance_listings=[make_listing(f"i-{n}", march_time(12)) for n in range(40)]
    )
    before = get_input_files(
        jobs.stream_current_inventory(spark, data.path, output_dir)
    )
    settings({"spark.fleetlens.stream.buckets": "3"})
    data.add(instance_listings=[make_listing("i-7", march_time(13))])
    after = jobs.stream_current_inventory(spark, data.path, output_dir)
    assert (
        after.count(),
        len(before),
        len(set(get_input_files(after)) - set(before)),
    ) == (40, 4, 1)


def test_unusable_samples_are_set_aside_once(
    spark, data_dirs, output_dir, stop_at_write
):
    with stop_at_write(2):
        jobs.stream_land_samples(spark, data_dirs["awkward"], output_dir)
    jobs.stream_land_samples(spark, data_dirs["awkward"], output_dir)
    faults = [
        (row["fault"],)
        for row in run_reference_sql(data_dirs["awkward"], "judged_samples")
    ]
    quarantined = tuples(spark.table("fleet.unusable_samples"), "verdict")
    assert quarantined == sorted(fault for fault in faults if fault != (None,))


def test_unreadable_tests_are_set_aside(spark, data, output_dir):
    # This output, and the copy of it that is cut off, are made up for the test.
    repeated_name = '{"intervals": 1, "intervals": [{"sum": {"bits_per_second": 2e9}}]}'
    data.add(
        speed_tests=[make_upload(1, repeated_name), make_upload(2, repeated_name[:-1])]
    )
    assert tuples(
        jobs.stream_network_report(spark, data.path, output_dir), "avg_gbps"
    ) == [(2,)]
    assert tuples(spark.table("fleet.unreadable_tests"), "test_id") == [(2,)]


def test_a_late_sample_unites_two_spells_across_midnight(spark, data, output_dir):
    data.add(
        metric_samples=[
            sample("a", march_time(27, minute=m), 90) for m in (-35, -15, 25, 30)
        ]
    )
    assert jobs.stream_cpu_alerts(spark, data.path, output_dir).count() == 0
    data.add(
        metric_samples=[
            sample("a", march_time(27, minute=5), 91),
            sample("a", march_time(27, minute=30), 99),
        ]
    )
    assert tuples(jobs.stream_cpu_alerts(spark, data.path, output_dir)) == [
        ("a", march_time(27, minute=-35), march_time(27, minute=30), 5, 99)
    ]


def test_a_late_listing_does_not_revive_a_terminated_machine(spark, data, output_dir):
    for day, state, n_left in [
        (12, "running", 1),
        (14, "terminated", 0),
        (13, "running", 0),
    ]:
        data.add(
            instance_listings=[make_listing("a", march_time(day), state_name=state)]
        )
        assert (
            jobs.stream_current_inventory(spark, data.path, output_dir).count()
            == n_left
        )


def test_the_watchlist_follows_the_inventory_between_restarts(spark, data, output_dir):
    data.add(
        price_list=[make_rate("r1", "m5.large", 1.0)],
        metric_samples=[sample("a", march_time(25), 10)],
    )
    for day, state, expected in [
        (26, "pending", []),
        (27, "running", ["a"]),
        (28, "stopped", []),
    ]:
        data.add(
            instance_listings=[make_listing("a", march_time(day), state_name=state)]
        )
        data.add(metric_samples=[sample("other", march_time(day), 10)])
        watchlist = jobs.stream_low_cpu_watchlist(spark, data.path, output_dir)
        assert [name for (name,) in tuples(watchlist, "instance_id")] == expected


def test_a_stream_may_start_before_its_first_file(spark, data, output_dir):
    Path(data.path, "metric_samples.parquet").mkdir(parents=True)
    assert jobs.stream_land_samples(spark, data.path, output_dir).count() == 0
    data.add(metric_samples=[sample("a", march_time(26), 1)])
    assert jobs.stream_land_samples(spark, data.path, output_dir).count() == 1


def test_with_an_interval_a_stream_keeps_running(
    spark, data, warehouse, output_dir, settings
):
    settings({"spark.fleetlens.stream.interval": "200 milliseconds"})
    table = warehouse.table("period_maxima")

    def wait_for(n_batches: int) -> None:
        deadline = time.monotonic() + 120
        while not table.has_finished(f"batch-{n_batches - 1}"):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    data.add(metric_samples=[sample("a", march_time(26), 1)])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(jobs.stream_period_maxima, spark, data.path, output_dir)
        try:
            wait_for(1)
            data.add(metric_samples=[sample("b", march_time(26), 1)])
            wait_for(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert running.result().count() == 2
