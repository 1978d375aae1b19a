"""Tests for incremental loads from the metric archive and for raw sample validation."""

from datetime import date

import pytest

from fleetlens.plans.metrics import history, jobs
from fleetlens.sources.deliveries import iter_pending_deliveries
from fleetlens.sources.tables import read_table
from tests.builders import InputDataDir, make_archive_row, march_time, sample
from tests.compare import assert_matches_sql, get_input_files, count_files_read, tuples

OLDER_RUN = [
    make_archive_row("a", march_time(18), 1, run_day=22),
    make_archive_row("a", march_time(21), 2, run_day=22),
]
NEWER_RUN = [
    make_archive_row("a", march_time(21), "nan", accountid=None),
    make_archive_row("a", march_time(24), 4),
]
EXPECTED_MERGED_ROWS = [
    (march_time(18), "1", 1, 1),
    (march_time(21), None, None, 2),
    (march_time(24), "1", 4, 1),
]
COLUMNS = ["period_time", "accountid", "cpuutilization", "n_versions"]


@pytest.mark.parametrize(
    "runs", [(OLDER_RUN, NEWER_RUN), (NEWER_RUN, OLDER_RUN, NEWER_RUN)]
)
def test_upsert_keeps_entire_latest_row_regardless_of_arrival_order(
    spark, data, output_dir, runs
):
    for run in runs:
        merged_df = jobs.upsert_metrics(spark, data.add(metric_archive=run), output_dir)
    assert tuples(merged_df, *COLUMNS) == EXPECTED_MERGED_ROWS


def test_upsert_merges_multiple_runs_per_step(spark, data_dirs):
    merged_df = jobs.upsert_metrics(spark, data_dirs["awkward"], runs_per_step=3)
    assert_matches_sql(merged_df, data_dirs["awkward"], "upsert_metrics")


def test_upsert_resumes_after_interruption(
    spark, data, warehouse, output_dir, stop_at_write
):
    data.add(metric_archive=OLDER_RUN + NEWER_RUN)
    with stop_at_write(2):
        jobs.upsert_metrics(spark, data.path, output_dir)
    assert tuples(spark.table("fleet.metrics_history"), "cpuutilization") == [
        (1,),
        (2,),
    ]
    first_day_file = get_input_files(history.get_history_table(warehouse).read())[0]

    merged_df = jobs.upsert_metrics(spark, data.path, output_dir)
    assert tuples(merged_df, *COLUMNS) == EXPECTED_MERGED_ROWS
    assert first_day_file in get_input_files(merged_df)
    assert get_input_files(
        jobs.upsert_metrics(spark, data.path, output_dir)
    ) == get_input_files(merged_df)


def test_new_run_rewrites_only_affected_date_partitions(spark, data, output_dir):
    data.add(metric_archive=OLDER_RUN)
    unaffected_file, affected_file = get_input_files(
        jobs.daily_usage_rollup(spark, data.path, output_dir)
    )
    data.add(
        metric_archive=[
            make_archive_row("a", march_time(21), 3),
            make_archive_row("a", march_time(24), 4),
        ]
    )
    usage_df = jobs.daily_usage_rollup(spark, data.path, output_dir)
    assert unaffected_file in get_input_files(
        usage_df
    ) and affected_file not in get_input_files(usage_df)
    assert_matches_sql(usage_df, data.path, "daily_usage_rollup")
    assert get_input_files(
        jobs.daily_usage_rollup(spark, data.path, output_dir)
    ) == get_input_files(usage_df)


@pytest.mark.parametrize(
    "job, column",
    [(jobs.upsert_metrics, "cpuutilization"), (jobs.daily_usage_rollup, "max_cpu")],
)
def test_run_is_reingested_when_collected_again(
    spark, tmp_path, output_dir, job, column
):
    for cpu in (10, 20):
        input_dir = InputDataDir(tmp_path / str(cpu)).add(
            metric_archive=[make_archive_row("a", march_time(21), cpu)]
        )
        assert tuples(job(spark, input_dir, output_dir), column) == [(cpu,)]


def test_delivery_reads_only_new_files_and_replays_after_interruption(
    spark, data, warehouse, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})

    def iter_deliveries():
        archive_df = read_table(spark, data.path, "metric_archive")
        return iter_pending_deliveries(warehouse.table("any"), archive_df)

    data.add(metric_archive=OLDER_RUN)
    interrupted_id, _ = next(iter_deliveries())
    data.add(metric_archive=NEWER_RUN[:1])
    (replayed_id, first_df), (_, second_df) = iter_deliveries()
    assert (replayed_id, first_df.count(), len(second_df.collect())) == (
        interrupted_id,
        2,
        1,
    )
    assert count_files_read(second_df) == 1
    assert list(iter_deliveries()) == []


def test_typed_archive_is_partitioned_by_statistic_and_run_date(
    spark, data, output_dir
):
    data.add(
        metric_archive=[
            *OLDER_RUN,
            make_archive_row("a", march_time(21), 5, file_path="elsewhere"),
        ]
    )
    jobs.retype_metrics(spark, data.path, output_dir)
    typed_df = spark.table("fleet.typed_metrics")
    assert tuples(typed_df, "statistic", "run_date", "cpuutilization") == [
        (None, None, 5),
        ("Maximum", date(2025, 3, 22), 1),
        ("Maximum", date(2025, 3, 22), 2),
    ]
    assert spark.sql("SHOW PARTITIONS fleet.typed_metrics").count() == 2


def test_deduplication_keeps_earliest_received_sample(
    spark, data, warehouse, output_dir
):
    duplicates = [
        sample("a", march_time(26), 5, received_at=march_time(day))
        for day in (28, 27, 27, 29)
    ]
    data.add(
        metric_samples=[*duplicates, sample("a", march_time(26), 5, unit="percent")]
    )
    jobs.validate_samples(spark, data.path, output_dir)
    assert tuples(warehouse.table("accepted_samples").read(), "received_at") == [
        (march_time(27),)
    ]
    assert tuples(
        warehouse.table("quarantined_samples").read(), "verdict", "received_at"
    ) == [
        *(("repeat", march_time(day)) for day in (27, 28, 29)),
        ("wrong_unit", march_time(26, minute=1)),
    ]


def test_every_sample_is_accepted_or_quarantined(spark, data_dirs, warehouse):
    raw_df = read_table(spark, data_dirs["awkward"], "metric_samples")
    jobs.validate_samples(spark, data_dirs["awkward"], warehouse.location.path)
    accepted_df, quarantined_df = (
        warehouse.table(table_name).read().select(*raw_df.columns)
        for table_name in ("accepted_samples", "quarantined_samples")
    )
    combined_df = accepted_df.union(quarantined_df)
    assert (
        combined_df.count() == raw_df.count()
        and raw_df.exceptAll(combined_df).count() == 0
    )
