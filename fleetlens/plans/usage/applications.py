"""Application-level usage analysis, grouping machines by their `app` tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, lead, lit, max_by, struct, when

from fleetlens.functions import with_column_evaluated_once
from fleetlens.functions.clock import HOUR, period_number
from fleetlens.functions.machines import tag_value
from fleetlens.operators.correlation import find_correlated_pairs
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.partitioning import repartition_if_large
from fleetlens.plans.metrics.archive import replace_long_tags, estimate_archive_tasks
from fleetlens.plans.prices.offers import OFFER_KEY
from fleetlens.sources.scratch import materialize

APP = ["accountid", "app"]

# Partitioning by time block reduces skew from large applications, while keeping adjacent rows
# together so they compress well.
_BLOCK_SECONDS = 4 * HOUR


def with_short_tags(archive: DataFrame) -> DataFrame:
    """Replace long tag strings with just the `app` tag to reduce shuffle size."""
    return replace_long_tags(
        archive, concat(lit("app:"), tag_value("instancetags", "app"))
    )


def compute_coincident_peaks(periods: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each application's sum of per-machine peaks and its peak combined load, in vCPUs.

    Each machine's peak is attached to its last row in the application, so a single scan yields both
    per-machine and per-period metrics. Aggregation parallelism scales with the archive size.
    """
    vcpu_lookup = materialize(offers.select(*OFFER_KEY, "vcpu").filter("vcpu > 0"))
    loads = (
        _with_app(periods.filter("cpu IS NOT NULL"))
        .join(broadcast_if_small(vcpu_lookup), OFFER_KEY)
        .withColumn("load", expr("cpu * vcpu / 100"))
    )
    machine_window = Window.partitionBy("instanceid", *APP).orderBy("period_time")
    cumulative_window = machine_window.rowsBetween(Window.unboundedPreceding, 0)
    peak = when(
        lead("period_time").over(machine_window).isNull(),
        F.max("load").over(cumulative_window),
    )
    time_block = period_number("period_time", _BLOCK_SECONDS).alias("block")
    loads_with_peaks = loads.select(
        *APP, time_block, "vcpu", peak.alias("peak"), "period_time", "load"
    )
    return (
        repartition_if_large(
            loads_with_peaks, [*APP, "block"], estimate_archive_tasks(periods)
        )
        .groupBy(*APP, "block", "period_time")
        .agg(
            count("peak").alias("n_machines"),
            *(F.sum(name).alias(name) for name in ("peak", "load", "vcpu")),
        )
        .groupBy(*APP)
        .agg(
            F.sum("n_machines").alias("n_machines"),
            F.sum("peak").alias("sum_of_peaks"),
            F.max("load").alias("peak_of_sum"),
            F.max("vcpu").alias("peak_vcpu"),
        )
    )


def find_correlated_machines(
    periods: DataFrame, min_common: int = 96, min_correlation: float = 0.8
) -> DataFrame:
    """Return pairs of machines with correlated CPU that were last seen in the same application."""
    point_expr = "struct(unix_seconds(period_time) AS time, cpu AS value)"
    cpu_series = (
        periods.groupBy("instanceid")
        .agg(
            max_by(struct("accountid", "instancetags"), "period_time").alias("latest"),
            expr(
                f"collect_list({point_expr}) FILTER (WHERE cpu IS NOT NULL) AS points"
            ),
        )
        .selectExpr("latest.*", "instanceid AS name", "points.time", "points.value")
    )
    return find_correlated_pairs(
        _with_app(cpu_series), APP, min_common, min_correlation
    ).selectExpr(
        "name_a AS instance_a", "name_b AS instance_b", *APP, "n_common", "correlation"
    )


def _with_app(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        df, "app", tag_value("instancetags", "app")
    ).filter("app IS NOT NULL")
