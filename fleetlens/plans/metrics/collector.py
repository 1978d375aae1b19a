"""Collector runs that build the wide metrics table from samples and listings."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetlens.functions.clock import HOUR, as_utc, start_of_day, utc_date, within
from fleetlens.functions.machines import region_of, tag_text, volume_text
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.rows import first_per_key
from fleetlens.plans.metrics.samples import is_usable, pivot_metrics_by_period
from fleetlens.sources.folders import Location, escape_glob
from fleetlens.sources.layout import Layout, unsorted_writes
from fleetlens.sources.schemas import METRIC_COLUMNS, STORED_METRICS_SCHEMA
from fleetlens.sources.scratch import materialize, get_scratch_folder
from fleetlens.sources.warehouse import Partitions, StoredTable, Warehouse

DEFAULT_RUN_TIME = datetime(2025, 3, 31, tzinfo=UTC)

COLLECTED_COLUMNS = [
    "instanceid",
    "period_time",
    "accountid",
    "az",
    "instancetype",
    "instancetags",
    "ebsbacked",
    "volumeids",
    "instancelaunchtime",
    *METRIC_COLUMNS,
]


@dataclass(frozen=True)
class Collection:
    """Settings for a run, which reads from `start_hours` to `end_hours` before its run time."""

    statistic: str = "Maximum"
    period_minutes: int = 30
    start_hours: int = 120
    end_hours: int = 0
    region: str | None = None
    account: str | None = None

    def __post_init__(self):
        if self.start_hours <= self.end_hours:
            raise ValueError("start_hours must lie further back than end_hours")

    def lookback(self, run_time: datetime) -> tuple[datetime, datetime]:
        """Return the start and exclusive end of the lookback window for `run_time`."""
        run_time = as_utc(run_time)
        hour = timedelta(hours=1)
        return run_time - self.start_hours * hour, run_time - self.end_hours * hour

    def partitions(self, *run_dates: date) -> Partitions:
        """Return the metrics table partitions written by runs on these dates."""
        region = [] if self.region is None else [self.region]
        return [(self.statistic, run_date, *region) for run_date in run_dates]


DEFAULT_COLLECTION_CONFIG = Collection()


def metrics_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of all collector runs. Its folder must not contain string-typed files."""
    partition_columns = ["statistic", "run_date", "region"]
    options = {"compression": "gzip"}
    layout = Layout(
        partition_columns, "parquet", options, STORED_METRICS_SCHEMA, shared=True
    )
    table = warehouse.table("metrics", layout)
    if table.location.holds("*/{year=,[0-9]}*"):
        raise FileExistsError(
            f"{table.location.path} holds all-text files, not typed runs"
        )
    return table


def get_running_machines_as_of(
    listings: DataFrame, run_time: datetime | Column
) -> DataFrame:
    """Return the machines last listed as running as of each `run_time`, with their attributes."""
    runs = listings.withColumn("run_time", lit(run_time))
    keys = ["instance_id", "run_time"]
    latest = first_per_key(
        runs.filter("listed_at <= run_time"), keys, desc("listed_at")
    )
    return latest.filter("state_name = 'running'").select(
        col("instance_id").alias("instanceid"),
        "run_time",
        col("account_id").alias("accountid"),
        "az",
        region_of("az").alias("region_code"),
        col("instance_type").alias("instancetype"),
        tag_text("instance_tags").alias("instancetags"),
        expr("root_device_type <=> 'ebs' AS ebsbacked"),
        volume_text("block_devices.ebs.volume_id").alias("volumeids"),
        col("launch_time").alias("instancelaunchtime"),
    )


def with_completeness(periods: DataFrame, *run_keys: str) -> DataFrame:
    """Add `complete`: whether a pivoted row has every metric its machine reports in any period."""
    period_bitmask = expr(
        " + ".join(
            f"if({name} IS NULL, 0, {1 << bit})"
            for bit, name in enumerate(METRIC_COLUMNS)
        )
    )
    machine_bitmask = bit_or(period_bitmask).over(
        Window.partitionBy("instance_id", *run_keys)
    )
    return periods.withColumn("complete", period_bitmask == machine_bitmask)


def collect_run(
    samples: DataFrame,
    machines: DataFrame,
    run_time: datetime,
    collection: Collection = DEFAULT_COLLECTION_CONFIG,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Compute one run: a row per machine and period, with the run's statistic and dates.

    A period missing any of its machine's metrics is dropped unless `keep_incomplete` is set.
    """
    machines = _filter_machines(machines, collection)
    if collection.region is not None or collection.account is not None:
        # Filter to the selected machines first, so only their samples are aggregated.
        machines = materialize(machines)
        machine_ids = broadcast_if_small(
            machines.selectExpr("instanceid AS instance_id")
        )
        samples = samples.join(machine_ids, "instance_id", "semi")
    periods = _aggregate_periods(samples, collection, *collection.lookback(run_time))
    if not keep_incomplete:
        periods = with_completeness(periods).filter("complete")
    run_ts = lit(as_utc(run_time))
    return _join_machine_attributes(
        periods.withColumn("run_time", run_ts),
        machines.withColumn("run_time", run_ts),
        collection,
    )


def collect_daily_runs(
    samples: DataFrame,
    listings: DataFrame,
    run_dates: Sequence[date],
    collection: Collection,
) -> DataFrame:
    """Compute the midnight runs for several dates in a single pass over the samples."""
    run_times = [start_of_day(run_date) for run_date in sorted(run_dates)]
    lookbacks = {run_time: collection.lookback(run_time) for run_time in run_times}
    matching_runs = [
        when(within("period_time", *bounds), lit(ts))
        for ts, bounds in lookbacks.items()
    ]
    start = lookbacks[run_times[0]][0]
    end = lookbacks[run_times[-1]][1]
    # Explode each period into one row per matching run only after the shuffle.
    periods = (
        _aggregate_periods(samples, collection, start, end)
        .repartition("instance_id")
        .withColumn("run_time", explode(array_compact(array(*matching_runs))))
    )
    return _join_machine_attributes(
        with_completeness(periods, "run_time").filter("complete"),
        _filter_machines(
            get_running_machines_as_of(listings, explode(lit(run_times))), collection
        ),
        collection,
    )


def fill_missing_metrics(collected: DataFrame) -> DataFrame:
    """Fill null metrics with 0 and record the number filled in `n_filled`."""
    n_filled = expr(" + ".join(f"int({name} IS NULL)" for name in METRIC_COLUMNS))
    return collected.withColumn("n_filled", n_filled).fillna(0.0, METRIC_COLUMNS)


def store_run(
    warehouse: Warehouse,
    samples: DataFrame,
    machines: DataFrame,
    run_time: datetime,
    collection: Collection = DEFAULT_COLLECTION_CONFIG,
) -> DataFrame:
    """Write a run to the metrics table, register the table and return the stored run.

    Only existing rows for the same statistic, run date, region and account are overwritten.
    """
    table = metrics_table(warehouse)
    partitions = collection.partitions(as_utc(run_time).date())
    rows = collect_run(samples, machines, run_time, collection)
    in_account = _account_filter(collection)
    if collection.account is not None:
        rows = rows.unionByName(table.read(partitions).filter(~in_account))
    table.write(rows.hint("rebalance", "region"), replacing=partitions)
    return table.read(partitions).filter(in_account)


def store_regions(
    warehouse: Warehouse,
    samples: DataFrame,
    machines: DataFrame,
    run_time: datetime,
    regions: Sequence[str] | None,
    max_workers: int,
) -> DataFrame:
    """Run one collector per region concurrently and return a summary per region and account.

    The samples are partitioned by region first, so each run scans only its own partition. A failed
    region does not stop the others. All failures are raised together at the end.
    """
    machines = materialize(machines)
    if regions is None:
        regions = [
            region for (region,) in machines.select("region_code").distinct().collect()
        ]

    def store_region(region: str, df: DataFrame) -> None:
        store_run(
            warehouse,
            df,
            machines,
            run_time,
            replace(DEFAULT_COLLECTION_CONFIG, region=region),
        )

    scratch = Location(
        warehouse.spark, get_scratch_folder(warehouse.spark, "regional_samples")
    )
    with scratch.staging() as staging_dir, ThreadPoolExecutor(max_workers) as pool:
        samples_by_region = _split_samples_by_region(
            samples, machines, run_time, sorted(set(regions)), staging_dir
        )
        futures = {
            region: pool.submit(store_region, region, df)
            for region, df in samples_by_region.items()
        }
    if errors := {
        region: future.exception()
        for region, future in futures.items()
        if future.exception()
    }:
        raise ExceptionGroup(
            f"not collected: {', '.join(errors)}", list(errors.values())
        )

    stored = metrics_table(warehouse).read(
        DEFAULT_COLLECTION_CONFIG.partitions(as_utc(run_time).date())
    )
    group_keys = ["region_code", "accountid"]
    return (
        machines.filter(col("region_code").isin(regions))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_running"))
        .join(_summarize_runs(stored, *group_keys), group_keys, "left")
        .withColumnRenamed("n_machines", "n_collected")
        .fillna(0, ["n_collected", "n_rows"])
    )


def backfill(
    warehouse: Warehouse,
    samples: DataFrame,
    listings: DataFrame,
    run_dates: Sequence[date],
    runs_per_step: int,
) -> DataFrame:
    """Write the pending daily runs and return a summary per run date and region.

    Each run is written atomically and then marked as finished, so an interruption loses at most one
    batch and never leaves a partial run.
    """
    table = metrics_table(warehouse)
    pending = [
        run_date
        for run_date in run_dates
        if not table.has_finished(f"backfill-{run_date}")
    ]
    for start in range(0, len(pending), runs_per_step):
        batch = pending[start : start + runs_per_step]
        rows = collect_daily_runs(samples, listings, batch, DEFAULT_COLLECTION_CONFIG)
        table.write(
            rows.hint("rebalance", "run_date", "region"),
            DEFAULT_COLLECTION_CONFIG.partitions(*batch),
        )
        for run_date in batch:
            table.mark_finished(f"backfill-{run_date}")
    table.register()
    return _summarize_runs(
        table.read(DEFAULT_COLLECTION_CONFIG.partitions(*run_dates)),
        "run_date",
        "region_code",
    )


def _split_samples_by_region(
    samples: DataFrame,
    machines: DataFrame,
    run_time: datetime,
    regions: list[str],
    staging_dir: Location,
) -> dict[str, DataFrame]:
    """Return the input samples for each region's run, partitioned into `staging_dir` in one pass."""
    if len(regions) < 2:
        return dict.fromkeys(regions, samples)
    region_no = array_position(lit(regions), col("region_code")).alias("region_no")
    region_lookup = machines.select(
        col("instanceid").alias("instance_id"), region_no
    ).filter("region_no > 0")
    recent = samples.filter(
        is_usable()
        & within("sampled_at", *DEFAULT_COLLECTION_CONFIG.lookback(run_time))
    )
    rows = recent.drop("received_at").join(
        broadcast_if_small(region_lookup), "instance_id"
    )
    with unsorted_writes(staging_dir.spark):
        rows.write.partitionBy("region_no").parquet(staging_dir.path)
    staged = staging_dir.spark.read.schema(rows.schema).parquet(
        escape_glob(staging_dir.path)
    )
    return {
        region: staged.filter(col("region_no") == n)
        for n, region in enumerate(regions, 1)
    }


def _summarize_runs(stored: DataFrame, *keys: str) -> DataFrame:
    return (
        stored.withColumn("region_code", region_of("az"))
        .groupBy(*keys)
        .agg(
            count_distinct("instanceid").alias("n_machines"),
            count("*").alias("n_rows"),
            F.min("period_time").alias("first_period"),
            F.max("period_time").alias("last_period"),
            F.max("cpuutilization").alias("maxcpu"),
        )
    )


def _aggregate_periods(
    samples: DataFrame, collection: Collection, start: datetime, end: datetime
) -> DataFrame:
    recent = samples.filter(within("sampled_at", start, end))
    return pivot_metrics_by_period(
        recent, collection.statistic, collection.period_minutes
    )


def _account_filter(collection: Collection) -> Column:
    account = collection.account
    return lit(True) if account is None else col("accountid").eqNullSafe(account)


def _filter_machines(machines: DataFrame, collection: Collection) -> DataFrame:
    if collection.region is not None:
        machines = machines.filter(col("region_code") == collection.region)
    return machines.filter(_account_filter(collection))


def _join_machine_attributes(
    periods: DataFrame, machines: DataFrame, collection: Collection
) -> DataFrame:
    """Inner join periods to each run's machines, adding machine attributes and run metadata."""

    def date_before_run(hours: int) -> Column:
        return utc_date(timestamp_seconds(unix_seconds("run_time") - hours * HOUR))

    return (
        periods.withColumnRenamed("instance_id", "instanceid")
        .join(machines, ["instanceid", "run_time"])
        .select(
            *COLLECTED_COLUMNS,
            lit(collection.period_minutes).alias("period_minutes"),
            date_before_run(collection.start_hours).alias("from_date"),
            date_before_run(collection.end_hours).alias("to_date"),
            lit(collection.statistic).alias("statistic"),
            utc_date("run_time").alias("run_date"),
            col("region_code").alias("region"),
        )
    )
