"""Typed tables from the archive: full copies, a deduplicated history and a union with new runs."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    lit,
    row_number,
    size,
    when,
)

from fleetlens.functions.clock import parse_date, parse_utc_timestamp, utc_date
from fleetlens.functions.run_paths import run_folder, parse_run_path
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.partitioning import (
    repartition_if_large,
    split_hot_keys,
    tasks_for_rows,
)
from fleetlens.plans.metrics.archive import (
    ROW_WIDTH,
    period_date_string,
    parse_archive,
    filter_well_formed,
    parse_metric_columns,
)
from fleetlens.plans.metrics.collector import DEFAULT_COLLECTION_CONFIG, metrics_table
from fleetlens.sources.deliveries import copy_new_partitions, iter_pending_deliveries
from fleetlens.sources.layout import Layout
from fleetlens.sources.schemas import METRIC_COLUMNS
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import Partitions, StoredTable, Warehouse

_PERIOD_KEY = ["statistic", "instanceid", "period_time"]
_ATTRIBUTE_COLUMNS = ["accountid", "az", "instancetype", "instancetags"]
_VERSION_COLUMNS = ["run_date", *_ATTRIBUTE_COLUMNS, *METRIC_COLUMNS]


class _Run(NamedTuple):
    statistic: str
    run_date: date
    days: list[date]
    n_rows: int

    @property
    def folder(self) -> str:
        return run_folder(self.statistic, self.run_date)


def store_typed_archive(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Write the typed archive partitioned by statistic and run date, and return the stored rows."""
    table = warehouse.table("typed_metrics", Layout(["statistic", "run_date"]))
    table.write(parse_archive(archive).drop("file_path"))
    return table.read()


def store_archive_as_runs(warehouse: Warehouse, archive: DataFrame) -> None:
    """Parse the archived runs and load each into its partitions of the collector's table."""
    table = metrics_table(warehouse)
    run_columns = {
        "region": col("file_region"),
        "period_minutes": lit(DEFAULT_COLLECTION_CONFIG.period_minutes),
    }

    def to_metrics_schema(rows: DataFrame) -> DataFrame:
        # Parse each distinct path once: parsing is slow, and all rows in a file share the path.
        path_columns = parse_run_path("file_path")
        paths = broadcast_if_small(materialize(rows.select("file_path").distinct()))
        typed = (
            parse_archive(rows)
            .drop(*path_columns)
            .join(paths.withColumns(path_columns), "file_path", "left")
        )
        return typed.withColumns(run_columns).select(*table.read([]).columns)

    copy_new_partitions(table, archive, to_metrics_schema)


def get_history_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of latest period versions, partitioned by statistic and period date."""
    return warehouse.table("metrics_history", Layout(["statistic", "period_date"]))


def merge_new_runs(
    warehouse: Warehouse, archive: DataFrame, runs_per_step: int = 1
) -> DataFrame:
    """Upsert runs from new or rewritten files, oldest first, and return the full history."""
    table = get_history_table(warehouse)
    for delivery_id, incoming in iter_pending_deliveries(table, archive):
        for _, statistic_runs in groupby(
            _list_runs(incoming), key=lambda run: run.statistic
        ):
            runs = list(statistic_runs)
            for start in range(0, len(runs), runs_per_step):
                batch = runs[start : start + runs_per_step]
                batch_id = quote(
                    f"{delivery_id}-{batch[0].folder}{len(batch)}", safe=""
                )
                table.update(partial(_merge_runs, table, incoming, batch), batch_id)
    table.register()
    n_versions = size("file_paths").alias("n_versions")
    stored = table.read(schema=_to_history_rows(archive).schema)
    return stored.select(*_PERIOD_KEY, *_VERSION_COLUMNS, n_versions)


def _merge_runs(
    table: StoredTable, archive: DataFrame, runs: Sequence[_Run]
) -> tuple[DataFrame, Partitions]:
    """Merge runs of one statistic with stored rows; return the result and the affected partitions.

    The merge uses a single shuffle by machine. Hot keys are deduplicated before the shuffle.
    """
    in_runs = reduce(or_, (col("file_path").startswith(run.folder) for run in runs))
    affected_partitions = {(run.statistic, day) for run in runs for day in run.days}
    n_rows = sum(run.n_rows for run in runs)
    splits = split_hot_keys(
        archive.filter(in_runs), "instanceid", tasks_for_rows(n_rows, ROW_WIDTH)
    )
    columns = [
        "instanceid",
        "period_time",
        "file_path",
        *_ATTRIBUTE_COLUMNS,
        *METRIC_COLUMNS,
    ]
    hot_rows, other_rows = (df.select(*columns) for df in splits)
    incoming = _to_history_rows(hot_rows.distinct().union(other_rows))
    stored = table.read(affected_partitions, incoming.schema)
    n_tasks = tasks_for_rows(n_rows + stored.count(), ROW_WIDTH)
    return _merge_period_versions(stored, incoming, n_tasks), affected_partitions


def _list_runs(archive: DataFrame) -> list[_Run]:
    """List the runs in the archive, sorted by statistic and then by run date."""
    path_columns = parse_run_path("file_path")
    runs = (
        archive.groupBy("file_path", period_date_string().alias("day"))
        .count()
        .groupBy(
            path_columns["run_date"].alias("run_date"),
            path_columns["statistic"].alias("statistic"),
        )
        .agg(
            collect_set(parse_date("day")).alias("days"), F.sum("count").alias("n_rows")
        )
    )
    return sorted(_Run(**run.asDict()) for run in runs.collect() if run.run_date)


def _to_history_rows(runs: DataFrame) -> DataFrame:
    """Convert each well-formed row to a single-version record in the history schema."""
    path_columns = parse_run_path("file_path")
    dates = {
        "period_date": utc_date("period_time"),
        "run_date": path_columns["run_date"],
    }
    return (
        parse_metric_columns(filter_well_formed(runs))
        .withColumn("period_time", parse_utc_timestamp("period_time"))
        .withColumns(
            {
                "statistic": path_columns["statistic"],
                "file_paths": array("file_path"),
                **dates,
            }
        )
        .select(*_PERIOD_KEY, "period_date", *_VERSION_COLUMNS, "file_paths")
    )


def _merge_period_versions(
    stored: DataFrame, incoming: DataFrame, n_tasks: int
) -> DataFrame:
    """Merge each period's versions, keeping all paths and the values from the path that sorts last.

    This makes merges idempotent and order-independent. A file rewritten at the same path overwrites
    its earlier values.
    """
    combined = stored.selectExpr("*", "false AS is_new").union(
        incoming.selectExpr("*", "true")
    )
    # Partition columns come first so this sort also satisfies the writer's required ordering.
    period_window = Window.partitionBy(
        "statistic", "period_date", "instanceid", "period_time"
    )
    latest_first = period_window.orderBy(desc("path"), desc("is_new"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_paths = array_distinct(flatten(collect_list("file_paths").over(full_window)))
    return (
        repartition_if_large(combined, ["instanceid"], n_tasks)
        .withColumn("path", array_max("file_paths"))
        .withColumns(
            {"position": row_number().over(latest_first), "file_paths": all_paths}
        )
        .filter("position = 1")
        .select(*stored.columns)
    )


def detect_underuse_changes(history: DataFrame, cpu_threshold: float) -> DataFrame:
    """Classify how the rows flagged `is_new` change each machine's underused status."""
    was_underused = col("old_peak_cpu") < cpu_threshold
    is_underused = col("peak_cpu") < cpu_threshold
    return (
        history.filter("accountid IS NOT NULL")
        .groupBy("instanceid")
        .agg(
            expr("max(cpuutilization) FILTER (WHERE NOT is_new) AS old_peak_cpu"),
            expr("max(cpuutilization) FILTER (WHERE is_new) AS new_peak_cpu"),
            F.max("cpuutilization").alias("peak_cpu"),
        )
        .withColumn(
            "outcome",
            when(was_underused & is_underused, "stays")
            .when(is_underused, "joins")
            .when(was_underused, "leaves")
            .otherwise("never"),
        )
    )


def union_archive_and_runs(
    archive: DataFrame, stored_runs: DataFrame, statistic: str, run_date: date
) -> DataFrame:
    """Union the parsed archive with the later typed runs by column name.

    `is_new` flags the stored run for the given statistic and date.
    """
    is_new = (col("statistic") == statistic) & (col("run_date") == run_date)
    return (
        parse_archive(archive)
        .withColumn("is_new", lit(False))
        .unionByName(stored_runs.withColumn("is_new", is_new), allowMissingColumns=True)
    )
