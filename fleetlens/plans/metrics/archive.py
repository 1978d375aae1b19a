"""The string-typed archive of earlier collector runs, and the typed views that reports read.

Runs overlap, so the same machine and half hour appears in several files; `period_rows` keeps the
latest version. After deduplication a machine has at most 48 rows per day, regardless of its input
row count, which makes windows partitioned by machine safe at any fleet size.

That step shuffles once, by machine, and later per-machine steps reuse the partitioning. Hot keys
(e.g. from a file loaded many times) are deduplicated before the shuffle, so a single task never
receives all of a hot key's raw rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    last,
    sequence,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetlens.functions.clock import (
    HALF_HOUR,
    MINUTE,
    is_utc_timestamp_string,
    parse_time_text,
    period_number,
    parse_utc_timestamp,
)
from fleetlens.functions.machines import region_of
from fleetlens.functions.numbers import decimal_number, finite, nearest_rank_percentile
from fleetlens.functions.rates import COUNTER_SECONDS, iops, mbps
from fleetlens.functions.run_paths import is_run_path, parse_run_path
from fleetlens.operators.partitioning import (
    estimate_rows,
    tune_scan_partition_size,
    cap_shuffle_partitions,
    repartition_if_large,
    estimate_rows_from_footers,
    split_hot_keys,
    tasks_for_rows,
)
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.schemas import METRIC_COLUMNS

HOURS_PER_PERIOD = 0.5
MACHINE_COLUMNS = ["instanceid", "accountid", "region_code", "instancetype"]

# With its path and tags, a row uses as much memory as three narrow rows, but little space on disk.
ROW_WIDTH = 3
_STORED_BYTES_PER_ROW = 5

# A digest is 128 characters long, so it cannot collide with the shorter strings left unhashed.
HAS_LONG_TAGS = "octet_length(instancetags) >= 128"
TAGS_DIGEST = "sha2(instancetags, 512)"


def parse_metric_columns(metrics: DataFrame) -> DataFrame:
    """Cast string or numeric metric columns to finite doubles, mapping 'nan' to null."""
    dtypes = dict(metrics.dtypes)

    def parse_metric(name: str) -> Column:
        return decimal_number(name) if dtypes[name] == "string" else finite(name)

    return metrics.withColumns({name: parse_metric(name) for name in METRIC_COLUMNS})


def with_load_metrics(
    metrics: DataFrame, counter_seconds: int = COUNTER_SECONDS
) -> DataFrame:
    """Parse the metric columns and add the sizing metrics `cpu`, `iops` and `mbps`."""
    return parse_metric_columns(metrics).withColumns(
        {
            "cpu": col("cpuutilization"),
            "iops": iops("diskreadops", "diskwriteops", counter_seconds),
            "mbps": mbps("networkin", "networkout", counter_seconds),
        }
    )


def parse_archive(archive: DataFrame) -> DataFrame:
    """Cast all archive rows to their proper types and add the columns parsed from the file path."""
    ebs_backed = expr(
        "CASE lower(ebsbacked) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )
    return parse_metric_columns(archive).select(
        "instanceid",
        "accountid",
        "az",
        "instancetype",
        "instancetags",
        "volumeids",
        ebs_backed.alias("ebsbacked"),
        parse_time_text("instancelaunchtime").alias("instancelaunchtime"),
        parse_time_text("period_time").alias("period_time"),
        *METRIC_COLUMNS,
        *(column.alias(name) for name, column in parse_run_path("file_path").items()),
        "file_path",
    )


def filter_well_formed(archive: DataFrame) -> DataFrame:
    """Keep rows with a parseable file path and period timestamp, without casting them."""
    return archive.filter(
        is_run_path("file_path") & is_utc_timestamp_string("period_time")
    )


def filter_by_statistic(archive: DataFrame, statistic: str) -> DataFrame:
    """Filter to one statistic's folder, using a predicate that is pushed down to the scan."""
    return archive.filter(col("file_path").startswith(f"metrics/{statistic}/"))


def period_date_string() -> Column:
    """Return the date prefix of an archive row's `period_time` string."""
    return substring("period_time", 1, len("yyyy-MM-dd"))


def latest_versions(versions: DataFrame, *within: Column) -> DataFrame:
    """Return the latest run's row per machine and period, ignoring rows with a null account.

    If the input mixes statistics, `within` must supply the extra keys that distinguish them.
    """
    keys = ["period_time", "instanceid", *within]
    return first_per_key(
        versions.filter("accountid IS NOT NULL"), keys, desc("file_path")
    )


def estimate_archive_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for the archive that `rows` was read from.

    File sizes account for wide rows; footer counts cover near-constant data that compresses well.
    """
    n_rows = max(
        estimate_rows(rows, _STORED_BYTES_PER_ROW), estimate_rows_from_footers(rows)
    )
    return tasks_for_rows(n_rows, ROW_WIDTH)


def repartition_by_machine(
    archive: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` and repartition by machine, sizing the partition count to the input.

    Only hot keys go through `deduplicate` before the shuffle. For other keys it would sort or hash
    each task's entire input to remove few rows.
    """
    n_tasks = estimate_archive_tasks(archive)
    tune_scan_partition_size(archive.sparkSession, n_tasks, _STORED_BYTES_PER_ROW)
    hot_rows, other_rows = map(
        transform, split_hot_keys(archive, "instanceid", n_tasks)
    )
    rows = deduplicate(hot_rows).union(other_rows)
    return repartition_if_large(
        rows, ["instanceid"], cap_shuffle_partitions(archive, n_tasks)
    )


def period_rows(archive: DataFrame) -> DataFrame:
    """Return the latest run's maxima per machine and half hour, ignoring null accounts."""
    maxima = filter_by_statistic(archive, "Maximum").filter("accountid IS NOT NULL")
    versions = repartition_by_machine(maxima, _get_half_hour_versions, latest_versions)
    return first_per_key(
        versions, ["instanceid", "period_time"], desc("file_path")
    ).select(
        "instanceid",
        "period_time",
        "accountid",
        "az",
        region_of("az").alias("region_code"),
        "instancetype",
        "instancetags",
        "cpu",
        "iops",
        "mbps",
        "cpucreditbalance",
        "cpusurpluscreditbalance",
    )


def _get_half_hour_versions(maxima: DataFrame) -> DataFrame:
    """Parse each run's half-hour rows to timestamps and numbers, which are smaller than strings."""
    maxima = filter_well_formed(maxima).withColumn(
        "period_time", parse_utc_timestamp("period_time")
    )
    return with_load_metrics(
        _resample_to_half_hours(maxima)
        if "period_minutes" in maxima.columns
        else maxima
    )


def _resample_to_half_hours(maxima: DataFrame) -> DataFrame:
    """Resample typed runs to half hours, exploding longer periods and aggregating shorter ones."""
    last_second = unix_seconds("period_time") + col("period_minutes") * MINUTE - 1
    buckets = sequence(
        period_number("period_time", HALF_HOUR), floor(last_second / HALF_HOUR)
    )
    keys = [
        "instanceid",
        "file_path",
        "accountid",
        "az",
        "instancetype",
        "instancetags",
    ]
    return (
        maxima.withColumn("half_hour", explode(buckets))
        .groupBy(
            *keys, timestamp_seconds(col("half_hour") * HALF_HOUR).alias("period_time")
        )
        .agg(*(F.max(name).alias(name) for name in METRIC_COLUMNS))
    )


def replace_long_tags(archive: DataFrame, replacement: Column) -> DataFrame:
    """Replace each long tag string with `replacement`.

    Tags can be many kilobytes, which a shuffle or sort would carry for every half-hour row.
    """
    tags = when(expr(HAS_LONG_TAGS), replacement).otherwise(col("instancetags"))
    return archive.withColumn("instancetags", tags)


def with_tag_digests(archive: DataFrame) -> DataFrame:
    """Replace each long tag string with its digest; `restore_long_tags` reverses this."""
    return replace_long_tags(archive, expr(TAGS_DIGEST))


def restore_long_tags(aggregated: DataFrame, archive: DataFrame) -> DataFrame:
    """Reverse `with_tag_digests(archive)` once the data is reduced to a few rows per machine.

    The lookup is unique per digest, so Spark eliminates the join if the tags are unused.
    """
    # With `any_value`, Spark would optimize away the `distinct` and sort every row with its tags.
    tag_lookup = (
        archive.filter(HAS_LONG_TAGS)
        .select("instancetags")
        .distinct()
        .groupBy(expr(TAGS_DIGEST).alias("_digest"))
        .agg(collect_list("instancetags")[0].alias("_text"))
    )
    joined = aggregated.join(tag_lookup, expr("instancetags = _digest"), "left")
    restored = joined.withColumn("instancetags", coalesce("_text", "instancetags"))
    return restored.select(*aggregated.columns)


def with_latest_attributes(periods: DataFrame) -> DataFrame:
    """Set account, zone and tags to each machine's latest values, and add `latest_type`."""
    ordered_window = Window.partitionBy("instanceid").orderBy("period_time")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_latest(name: str) -> Column:
        return last(name).over(full_window)

    attributes = {
        name: get_latest(name)
        for name in ("accountid", "az", "region_code", "instancetags")
    }
    return periods.withColumns(
        {**attributes, "latest_type": get_latest("instancetype")}
    )


def filter_to_latest_type(periods: DataFrame) -> DataFrame:
    """Keep the periods that match each machine's latest type, and apply its latest attributes.

    CPU percentages are not comparable across a resize, so sizing ignores the rows before it.
    """
    return (
        with_latest_attributes(periods)
        .filter("instancetype = latest_type")
        .drop("latest_type")
    )


def aggregate_machine_usage(
    current_periods: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate the sizing metrics to one row per machine; Spark prunes unused aggregates.

    `hours` covers all of a machine's current rows; `n_periods` counts those with a non-null CPU.
    """
    return current_periods.groupBy(*MACHINE_COLUMNS).agg(
        any_value("az").alias("az"),
        any_value("instancetags").alias("instancetags"),
        (count("*") * HOURS_PER_PERIOD).alias("hours"),
        count("cpu").alias("n_periods"),
        F.max("cpu").alias("peak_cpu"),
        nearest_rank_percentile("cpu", 95).alias("p95_cpu"),
        F.max("iops").alias("peak_iops"),
        F.max("mbps").alias("peak_mbps"),
        *extra_aggs,
    )
