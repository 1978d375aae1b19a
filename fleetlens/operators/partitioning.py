"""Partition sizing and skew handling for workloads whose per-row cost Spark cannot estimate."""

import math
import re
from collections.abc import Callable, Sequence
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_list,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fleetlens.sources.folders import Location

# This many narrow rows use about 250 MB in a sort or aggregation.
ROWS_PER_TASK = 1_500_000

_SLOTS_PER_TASK = 16
_FILE_SAMPLE_SIZE = 100

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_BYPASS_MERGE_THRESHOLD_CONF = "spark.shuffle.sort.bypassMergeThreshold"


def repartition_fixed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions that AQE will not coalesce.

    Use this for many small keys that are each expensive to process, e.g. when each writes a file.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tasks_for_rows(n_rows: int, width: int = 1) -> int:
    """Return the task count needed to fit `n_rows` in memory, each `width` times a narrow row."""
    return math.ceil(n_rows * width / ROWS_PER_TASK)


def estimate_rows(source_df: DataFrame, bytes_per_row: int) -> int:
    """Estimate the row count from input file sizes, without triggering a Spark job."""
    return math.ceil(_estimate_sum_over_files(source_df, Location.size) / bytes_per_row)


def estimate_rows_from_footers(source_df: DataFrame) -> int:
    """Estimate the row count from file footers. Parquet only, but unaffected by compression."""
    return math.ceil(
        _estimate_sum_over_files(source_df, lambda file: sum(file.row_groups()))
    )


def tune_scan_partition_size(
    spark: SparkSession, n_tasks: int, bytes_per_row: int
) -> None:
    """Limit scan partitions to fit in memory when `n_tasks` exceeds the bypass merge threshold.

    Above the threshold, each map task buffers its entire input, by default tens of millions of
    rows. Scans are split at execution time, so the limit stays set on the session. An existing
    user setting is not overridden.
    """
    is_buffered = n_tasks > _get_bypass_merge_threshold(spark)
    if is_buffered and spark.conf.get(MAX_PARTITION_BYTES_CONF, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_CONF, ROWS_PER_TASK * bytes_per_row)


def cap_shuffle_partitions(source_df: DataFrame, n_tasks: int) -> int:
    """Cap `n_tasks` at the bypass merge threshold if scan partitions are too large to buffer.

    The cap applies when a scan task would hold more rows than one of the capped shuffle
    partitions. Does not trigger a Spark job.
    """
    threshold = _get_bypass_merge_threshold(source_df.sparkSession)
    if (
        n_tasks <= threshold
        or _at_least_default_parallelism(source_df, threshold) > threshold
    ):
        return n_tasks
    return threshold if _max_scan_fraction(source_df) > 1 / threshold else n_tasks


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Repartition by `keys` into at least `n_tasks` partitions; Spark chooses if `n_tasks` <= 1.

    Spark sizes partitions by compressed bytes, but telemetry is 10-50x larger in memory.
    """
    if n_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(_at_least_default_parallelism(rows, n_tasks), *keys)


def split_hot_keys(
    rows: DataFrame, key: str, n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (hot, other), where a hot key fills over half of one of `n_tasks` tasks.

    Rows are counted in a few hash buckets per task, so the result stays small at any key
    cardinality. Keys sharing a bucket with a hot key are also hot; no key appears in both outputs.
    """
    n_tasks = _at_least_default_parallelism(rows, n_tasks)
    bucket = pmod(xxhash64(key), lit(n_tasks * _SLOTS_PER_TASK))
    hot_buckets = (
        rows.select(bucket.alias("slot"))
        .groupBy("slot")
        .agg(count("*").alias("n"))
        .agg(
            collect_list(struct("slot", "n")).alias("slots"), F.sum("n").alias("total")
        )
        .selectExpr(f"filter(slots, s -> s.n > total / {2 * n_tasks}).slot AS full")
    )
    is_hot = array_contains(hot_buckets.scalar(), bucket)
    return rows.filter(is_hot), rows.filter(~is_hot)


def reduce_within_keys(
    rows: DataFrame, key: str, n_tasks: int, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn`, an aggregation by `key` and other columns that removes very few rows.

    Map-side aggregation would only fill memory and spill, so rows are shuffled once by key without
    it. Hot keys go directly to `reduce_fn`, whose finer grouping spreads them across tasks.
    """
    hot_df, other_df = split_hot_keys(rows, key, n_tasks)
    return reduce_fn(hot_df).union(
        reduce_fn(repartition_if_large(other_df, [key], n_tasks))
    )


def reduce_within_keys_sql(
    rows: str, key: str, n_tasks: int, reduce_fn: Callable[[str], str]
) -> str:
    """Build the SQL equivalent of `reduce_within_keys` for use in a persistent view.

    `rows` is a relation name, and `reduce_fn` returns the aggregation query for a given relation.
    """
    bucket = f"pmod(xxhash64({key}), {n_tasks * _SLOTS_PER_TASK})"
    hot_buckets = f"""
        SELECT filter(slots, s -> s.n > total / {2 * n_tasks}).slot
        FROM (
            SELECT collect_list(struct(slot, n)) AS slots, sum(n) AS total
            FROM (SELECT {bucket} AS slot, count(*) AS n FROM {rows} GROUP BY {bucket})
        )
    """
    is_hot = f"array_contains(({hot_buckets}), {bucket})"
    hot_sql = f"(SELECT * FROM {rows} WHERE {is_hot})"
    other_sql = f"(SELECT /*+ REPARTITION({n_tasks}, {key}) */ * FROM {rows} WHERE NOT {is_hot})"
    return f"{reduce_fn(hot_sql)} UNION ALL {reduce_fn(other_sql)}"


def _at_least_default_parallelism(rows: DataFrame, n_tasks: int) -> int:
    return max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def _get_bypass_merge_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(_BYPASS_MERGE_THRESHOLD_CONF, "200"))


def _get_max_partition_bytes(spark: SparkSession) -> int:
    number, unit = re.search(
        r"(\d+)(\D?)", spark.conf.get(MAX_PARTITION_BYTES_CONF).strip()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit.lower())


def _max_scan_fraction(source_df: DataFrame) -> float:
    """Estimate the largest fraction of the input bytes that a single scan task may read.

    A row group is never split across tasks, regardless of the configured partition size.
    """
    row_group_sizes = [
        file.size() / max(1, len(file.row_groups()))
        for file in _sample_input_files(source_df)
    ]
    max_task_bytes = max(
        _get_max_partition_bytes(source_df.sparkSession), *row_group_sizes
    )
    return max_task_bytes / _estimate_sum_over_files(source_df, Location.size)


def _sample_input_files(source_df: DataFrame) -> list[Location]:
    files = sorted(source_df.inputFiles())
    step = max(1, math.ceil(len(files) / _FILE_SAMPLE_SIZE))
    return [Location(source_df.sparkSession, unquote(uri)) for uri in files[::step]]


def _estimate_sum_over_files(
    source_df: DataFrame, metric_fn: Callable[[Location], int]
) -> float:
    """Estimate the sum of `metric_fn` over all input files by extrapolating from a sample."""
    sample = _sample_input_files(source_df)
    return len(source_df.inputFiles()) * fmean(map(metric_fn, sample)) if sample else 0
