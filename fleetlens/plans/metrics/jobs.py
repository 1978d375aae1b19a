"""Entry points that collect, store and validate metrics."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.functions.clock import as_utc
from fleetlens.functions.documents import allow_duplicate_json_keys
from fleetlens.functions.run_paths import run_folder
from fleetlens.plans.inputs import read_samples_and_listings, read_samples_and_machines
from fleetlens.plans.inventory import responses
from fleetlens.plans.metrics import (
    collector,
    daily,
    history,
    quality,
    samples,
    sketches,
    text_export,
)
from fleetlens.plans.metrics.collector import (
    COLLECTED_COLUMNS,
    DEFAULT_RUN_TIME,
    DEFAULT_COLLECTION_CONFIG,
    Collection,
)
from fleetlens.plans.thresholds import UNDERUSED_CPU
from fleetlens.sources.schemas import METRIC_COLUMNS
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def collect_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    region: str | None = None,
    account: str | None = None,
    statistic: str = DEFAULT_COLLECTION_CONFIG.statistic,
    period_minutes: int = DEFAULT_COLLECTION_CONFIG.period_minutes,
    start_hours: int = DEFAULT_COLLECTION_CONFIG.start_hours,
    end_hours: int = DEFAULT_COLLECTION_CONFIG.end_hours,
) -> DataFrame:
    """Run the collector: aggregate raw samples into the `metrics` table that reports read.

    Each machine running at `run_time` gets one row per period between `start_hours` and `end_hours`
    earlier, with the statistic of each metric and the machine's attributes. Periods missing any
    metric that the machine reports are dropped. A rerun for the same date overwrites only its own
    rows. Returns the stored run.
    """
    collection = Collection(
        statistic, period_minutes, start_hours, end_hours, region, account
    )
    warehouse = Warehouse.for_job(spark, output_dir)
    inputs = read_samples_and_machines(spark, data_dir, run_time)
    return collector.store_run(warehouse, *inputs, run_time, collection).select(
        *COLLECTED_COLUMNS
    )


def collect_metrics_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    period_minutes: int = 60,
) -> DataFrame:
    """Run the collector for hourly averages, which show typical rather than peak load.

    The run is stored in `metrics` alongside the Maximum runs, with its period length.
    """
    run_params = {"statistic": "Average", "period_minutes": period_minutes}
    stored = collect_metrics(spark, data_dir, output_dir, run_time, **run_params)
    return stored.withColumns({name: lit(value) for name, value in run_params.items()})


def collect_regions_at_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    regions: str | None = None,
    at_once: int = 8,
) -> DataFrame:
    """Run an independent collector per region, up to `at_once` concurrently, writing to `metrics`.

    `regions` is comma-separated and defaults to all regions with a running machine. Successful
    regions stay stored if others fail, and the error lists the failed ones so they can be retried
    separately. Returns the counts of running and collected machines per region and account.
    """
    region_codes = (
        None if regions is None else [region.strip() for region in regions.split(",")]
    )
    warehouse = Warehouse.for_job(spark, output_dir)
    inputs = read_samples_and_machines(spark, data_dir, run_time)
    return collector.store_regions(warehouse, *inputs, run_time, region_codes, at_once)


def collect_from_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = datetime(2025, 3, 31, 7, tzinfo=UTC),
    region: str | None = None,
    account: str | None = None,
    statistic: str = DEFAULT_COLLECTION_CONFIG.statistic,
    period_minutes: int = DEFAULT_COLLECTION_CONFIG.period_minutes,
    start_hours: int = DEFAULT_COLLECTION_CONFIG.start_hours,
    end_hours: int = DEFAULT_COLLECTION_CONFIG.end_hours,
) -> DataFrame:
    """Like `collect_metrics`, but read the running machines from raw inventory pages.

    No nightly listing is required. The machines are written to `running_machines`, and malformed
    pages to `quarantined_responses`.
    """
    allow_duplicate_json_keys(spark)
    collection = Collection(
        statistic, period_minutes, start_hours, end_hours, region, account
    )
    warehouse = Warehouse.for_job(spark, output_dir)
    pages = read_table(spark, data_dir, "inventory_responses")
    inputs = read_table(
        spark, data_dir, "metric_samples"
    ), responses.write_inventory_tables(warehouse, pages)
    return collector.store_run(warehouse, *inputs, run_time, collection).select(
        *COLLECTED_COLUMNS
    )


def collect_metrics_zero_filled(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Collect a run, keeping incomplete periods and filling their missing metrics with 0.

    Intended for consumers that cannot handle nulls. `n_filled` counts the filled values per row.
    """
    inputs = read_samples_and_machines(spark, data_dir, run_time)
    collected = collector.collect_run(*inputs, run_time, keep_incomplete=True)
    dimensions = ["instanceid", "period_time", "accountid", "az", "instancetype"]
    return collector.fill_missing_metrics(
        collected.select(*dimensions, *METRIC_COLUMNS)
    )


def backfill_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2025, 3, 26),
    last_date: date = date(2025, 3, 31),
    runs_per_step: int = 3,
) -> DataFrame:
    """Backfill the midnight collector runs for a date range after an outage.

    Runs in a batch share one pass over the samples, and each is written atomically. A restart with
    the same `output_dir` skips finished runs. Returns a summary per run date and region.
    """
    if first_date > last_date:
        raise ValueError("first_date lies after last_date")
    run_dates = [
        first_date + timedelta(n) for n in range((last_date - first_date).days + 1)
    ]
    warehouse = Warehouse.for_job(spark, output_dir)
    inputs = read_samples_and_listings(spark, data_dir)
    return collector.backfill(warehouse, *inputs, run_dates, runs_per_step)


def export_metrics_as_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export a collector run in the archive's string-typed format for legacy consumers.

    Files go to 'metrics/<statistic>/<yyyy>/<MM>/<dd>/' under `output_dir`, one file name per region,
    with 'nan' for missing metrics. A rerun overwrites them. Returns the rows read back from them.
    """
    inputs = read_samples_and_machines(spark, data_dir, run_time)
    collected = collector.collect_run(*inputs, run_time)
    folder = run_folder(DEFAULT_COLLECTION_CONFIG.statistic, as_utc(run_time).date())
    return text_export.export_run(
        Warehouse.for_job(spark, output_dir), collected, folder
    )


def period_statistics(
    spark: SparkSession, data_dir: str, period_minutes: int = 60
) -> DataFrame:
    """Compute the minimum, maximum, average, sum and count per machine, metric and period.

    A collector run keeps only one statistic; this returns all five, for all machines and the full
    time range. Duplicate samples are counted once.
    """
    return samples.period_statistics(
        read_table(spark, data_dir, "metric_samples"), period_minutes
    )


def retype_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the string-typed archive and write it to `typed_metrics` for numeric SQL queries.

    Every row is kept. Unparseable numbers and timestamps become null, and the statistic, region and
    dates in the file path become columns.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    return history.store_typed_archive(
        warehouse, read_table(spark, data_dir, "metric_archive")
    )


def upsert_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_per_step: int = 1,
) -> DataFrame:
    """Upsert overlapping runs into `metrics_history`, which holds one version of each period.

    The latest run's version is kept, regardless of arrival order. Runs are merged sequentially, and
    only from files added or rewritten since the last call. Increase `runs_per_step` to speed up the
    initial load of a large archive.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return history.merge_new_runs(
        Warehouse.for_job(spark, output_dir), archive, runs_per_step
    )


def append_run_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    cpu_threshold: float = UNDERUSED_CPU,
) -> DataFrame:
    """Store a new run alongside earlier ones and return its effect on the peak report.

    Returns one row per machine with its previous, new-run and overall peak CPU, and an `outcome`:
    it 'joins', 'leaves' or 'stays' on the list of underused machines, or was 'never' on it.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    archive = read_table(spark, data_dir, "metric_archive")
    collector.store_run(
        warehouse, *read_samples_and_machines(spark, data_dir, run_time), run_time
    )
    stored = collector.metrics_table(warehouse).read()
    run_date = as_utc(run_time).date()
    all_runs = history.union_archive_and_runs(
        archive, stored, DEFAULT_COLLECTION_CONFIG.statistic, run_date
    )
    return history.detect_underuse_changes(all_runs, cpu_threshold)


def daily_usage_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh `daily_usage`, a rollup of CPU, disk and network metrics per machine and day.

    Dashboards read it instead of the archive. A new run revises the days in its lookback window,
    and only those partitions are recomputed and overwritten.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return daily.refresh_daily_usage(Warehouse.for_job(spark, output_dir), archive)


def validate_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route every raw sample to either `accepted_samples` or `quarantined_samples`.

    A sample is quarantined if its namespace, metric, unit or value is invalid, or if it duplicates
    one received earlier. Returns row and machine counts per metric and verdict for feed monitoring.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    return quality.validate_samples(
        warehouse, read_table(spark, data_dir, "metric_samples")
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, longer_than_minutes: int = 60
) -> DataFrame:
    """Find long gaps between a machine's CPU samples, which may hide its true peak.

    Returns one row per gap, with the CPU values before and after it.
    """
    raw_samples = read_table(spark, data_dir, "metric_samples")
    return quality.find_reporting_gaps(raw_samples, longer_than_minutes)


def dropped_period_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the periods that a collector run drops because one of a machine's metrics is missing.

    Returns one row per affected machine, with its most frequently missing metric. If the dropped
    peak exceeds the retained peak, reports understate the machine's load.
    """
    raw_samples = read_table(spark, data_dir, "metric_samples")
    return quality.summarize_dropped_periods(
        raw_samples, *DEFAULT_COLLECTION_CONFIG.lookback(run_time)
    )


def run_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods for which two runs recorded a different CPU value or machine type.

    Late-arriving samples cause CPU conflicts, and resizes cause type conflicts. Each row shows the
    earliest and latest version.
    """
    return quality.find_overlap_conflicts(read_table(spark, data_dir, "metric_archive"))


def sample_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from sampling to arrival, per day and metric.

    The exact median, p99 and maximum show how much runs must overlap to capture late samples.
    """
    return quality.compute_arrival_delays(read_table(spark, data_dir, "metric_samples"))


def fleet_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, p95 and p99 of each metric per machine type, over all raw samples.

    Shows the typical load for each type. Counts and maxima are exact, and the percentile rank error
    is well under one percent.
    """
    return sketches.estimate_fleet_percentiles(
        *read_samples_and_listings(spark, data_dir)
    )


def rolling_p95_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 5,
) -> DataFrame:
    """Estimate each machine's rolling p95 CPU over `days` days, for every day that it reported.

    Samples are aggregated into one sketch per machine and day in `daily_cpu_summaries`, and the
    result uses only those sketches. Later calls with the same `output_dir` read only new files and
    merge their samples into the matching days, so input files must be immutable.
    """
    raw_samples = read_table(spark, data_dir, "metric_samples")
    summaries = sketches.store_daily_cpu_summaries(
        Warehouse.for_job(spark, output_dir), raw_samples
    )
    return sketches.estimate_rolling_p95(summaries, days)


def active_machines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of machines that send samples, per hour, per day and overall.

    Includes short-lived machines that never appear in a nightly listing.
    """
    return sketches.estimate_active_machines(
        read_table(spark, data_dir, "metric_samples")
    )


def heavy_reporters_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find IDs that account for at least `min_share` of all samples, with estimated row counts.

    Such an ID is usually shared by many clones of one image, so its aggregated metrics do not
    represent any real machine.
    """
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "metric_samples"), min_share
    )
