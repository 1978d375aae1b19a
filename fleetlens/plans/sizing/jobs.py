"""Entry points for right-sizing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, substring_index

from fleetlens.functions.rates import COUNTER_SECONDS
from fleetlens.plans.inputs import (
    read_limit_readings,
    read_list_offers,
    read_machine_usage,
    read_period_rows,
    read_prices_and_regions,
    read_running_machines,
)
from fleetlens.plans.limits.readings import compute_free_capacity
from fleetlens.plans.metrics.archive import latest_versions, filter_by_statistic
from fleetlens.plans.metrics.samples import compute_cpu_and_memory_peaks
from fleetlens.plans.network.throughput import regional_bandwidths, type_bandwidths
from fleetlens.plans.prices.offers import (
    OFFER_KEY,
    list_offers,
    get_reserved_prices,
    get_standard_offers,
)
from fleetlens.plans.sizing import backtest, migration, recommendations, reports, waste
from fleetlens.plans.thresholds import PERCENTILE_ACCURACY, UNDERUSED_CPU
from fleetlens.sources.tables import read_table


def max_report(
    spark: SparkSession,
    data_dir: str,
    cpu_threshold: float = UNDERUSED_CPU,
    statistic: str | None = None,
    counter_seconds: int = COUNTER_SECONDS,
) -> DataFrame:
    """Build the peak report: downsizing candidates whose CPU never reached the threshold.

    Each row shows peak CPU, IOPS and Mbps with the type's specs and hourly price. A machine has one
    row per combination of tags, type, zone and distinct offer. All runs are included, across all
    statistics unless `statistic` is set. Machines without a price are excluded.
    """
    metrics = _read_runs(spark, data_dir, statistic)
    offers = _read_standard_offers(spark, data_dir)
    return reports.max_report(metrics, offers, cpu_threshold, counter_seconds)


def p95_report(
    spark: SparkSession,
    data_dir: str,
    statistic: str | None = None,
    count_overlaps_once: bool = False,
    accuracy: int = PERCENTILE_ACCURACY,
    counter_seconds: int = COUNTER_SECONDS,
) -> DataFrame:
    """Build the percentile report: p95 CPU, IOPS and Mbps for every priced machine.

    It has the same grain and prices as `max_report`, but no threshold, and ignores rare spikes. A
    period covered by overlapping runs is counted once per run. Set `count_overlaps_once` to
    deduplicate such periods, keeping the latest run for each statistic.
    """
    metrics = _read_runs(spark, data_dir, statistic)
    offers = _read_standard_offers(spark, data_dir)
    if count_overlaps_once:
        metrics = latest_versions(metrics, substring_index("file_path", "/", 2))
    return reports.p95_report(metrics, offers, accuracy, counter_seconds)


def max_report_latest_run(
    spark: SparkSession, data_dir: str, cpu_threshold: float = UNDERUSED_CPU
) -> DataFrame:
    """Build the peak report from only the latest Maximum run in each account and region.

    This prevents an old peak from excluding a machine from the report.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return reports.build_latest_run_report(
        archive, _read_standard_offers(spark, data_dir), cpu_threshold
    )


def unpriced_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List machines that are always excluded from the reports, each with a `reason`.

    The reason is a missing account, an unknown region or type, or no standard offer for the pair.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return reports.find_unpriced_machines(
        archive, *read_prices_and_regions(spark, data_dir)
    )


def downsize_recommendations(
    spark: SparkSession, data_dir: str, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Recommend a cheaper same-family type for each underused machine, with the monthly saving.

    The target is the cheapest type on which peak CPU, scaled by vCPU, stays below `target_cpu`.
    Memory usage is not measured, so the machine's owner must still check it.
    """
    return recommendations.recommend_downsizing(
        *_read_usage_and_offers(spark, data_dir), target_cpu
    )


def upsize_recommendations(
    spark: SparkSession, data_dir: str, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Recommend a larger type for each machine with saturated p95 CPU, with the extra monthly cost.

    The target is the family's cheapest type that brings p95 below `target_cpu`; null if none does.
    """
    return recommendations.recommend_upsizing(
        *_read_usage_and_offers(spark, data_dir), target_cpu
    )


def cheapest_fitting_type(
    spark: SparkSession, data_dir: str, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Search all families in a machine's region for a cheaper type that meets its requirements.

    The type must handle the machine's p95 CPU load, have at least as much memory, have local disks
    if the machine uses any, and have reached the required bandwidth in throughput tests.
    """
    usage, offers = _read_usage_and_offers(spark, data_dir)
    bandwidths = type_bandwidths(read_table(spark, data_dir, "network_docs"))
    return recommendations.find_cheapest_fitting_type(
        usage, offers, bandwidths, target_cpu
    )


def size_by_measured_memory(
    spark: SparkSession,
    data_dir: str,
    target_cpu: float = UNDERUSED_CPU,
    target_memory: float = 80.0,
) -> DataFrame:
    """Right-size running machines whose agent reports memory, based on measured usage.

    The target is the region's cheapest type, of any family, that keeps peak CPU and memory below
    their target percentages. It may cost more than the current type, and is null if none fits.
    """
    peaks = compute_cpu_and_memory_peaks(read_table(spark, data_dir, "metric_samples"))
    running_machines = read_running_machines(spark, data_dir)
    offers = read_list_offers(spark, data_dir)
    return recommendations.recommend_by_memory(
        peaks, running_machines, offers, target_cpu, target_memory
    )


def backtest_downsizing(
    spark: SparkSession, data_dir: str, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Backtest peak-based and p95-based sizing by replaying each past run's recommendations.

    Each row is the target for one machine, run and `basis`. `n_tight` and `n_overloaded` count the
    later half-hour periods in which it would have reached `target_cpu` and 100% CPU, respectively.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return backtest.backtest_recommendations(
        archive, read_list_offers(spark, data_dir), target_cpu
    )


def idle_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List idle machines with their monthly cost.

    An idle machine has at least a day of readings and never reached 5% CPU, 1 IOPS or 1 Mbps.
    """
    return waste.find_idle_machines(*_read_usage_and_offers(spark, data_dir))


def cpu_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the machine count and monthly spend below CPU thresholds of 10, 20, ... 100%.

    Each threshold is applied to both peak and p95 CPU. Use the result to choose a threshold.
    """
    return waste.sweep_thresholds(*_read_usage_and_offers(spark, data_dir))


def top_waste_per_account(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each account's top `limit` underused machines and its total unused cost.

    Machines are ranked by `unused_cost`: their cost times the fraction of CPU unused at peak.
    """
    return waste.rank_by_unused_cost(*_read_usage_and_offers(spark, data_dir), limit)


def savings_by_account(
    spark: SparkSession, data_dir: str, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Sum each account's potential monthly savings from shutdowns, downsizing and type changes.

    The three sets of recommendations overlap, so adding them would double count. Each machine is
    counted once, under the `action` with the largest saving.
    """
    usage, offers = _read_usage_and_offers(spark, data_dir)
    bandwidths = type_bandwidths(read_table(spark, data_dir, "network_docs"))
    return waste.summarize_best_savings(usage, offers, bandwidths, target_cpu)


def consolidation_plan(
    spark: SparkSession,
    data_dir: str,
    host_vcpu: int = 16,
    target_cpu: float = UNDERUSED_CPU,
) -> DataFrame:
    """Bin-pack underused machines onto shared hosts within each account and region.

    A host stays within `target_cpu` even if all its machines peak at once, and no two hosts could
    be merged. A machine that exceeds this capacity on its own gets a separate host.
    """
    return waste.consolidate_machines(
        *_read_usage_and_offers(spark, data_dir), host_vcpu, target_cpu
    )


def fleet_migration_plan(
    spark: SparkSession,
    data_dir: str,
    target_cpu: float = UNDERUSED_CPU,
    machine_limit: str = "Running machines",
) -> DataFrame:
    """Jointly plan every machine's type, region and reservations, with cost before and after.

    A new type or region must meet the requirements of `cheapest_fitting_type`, using regional
    bandwidth measurements where available. Moves into a region are capped by the account's
    remaining quota there; `machine_limit` names that limit check. Machines that run at different
    hours are grouped where they can share a reservation.
    """
    tables = read_prices_and_regions(spark, data_dir)
    network_docs = read_table(spark, data_dir, "network_docs")
    offers = (
        recommendations.with_capabilities(
            list_offers(*tables), type_bandwidths(network_docs)
        )
        .join(regional_bandwidths(network_docs), OFFER_KEY, "left")
        .withColumn("bandwidth", coalesce("regional_bandwidth", "bandwidth"))
    )
    return migration.plan_migration(
        read_period_rows(spark, data_dir),
        offers.join(get_reserved_prices(*tables), OFFER_KEY, "left"),
        compute_free_capacity(read_limit_readings(spark, data_dir), machine_limit),
        target_cpu,
    )


def _read_runs(spark: SparkSession, data_dir: str, statistic: str | None) -> DataFrame:
    archive = read_table(spark, data_dir, "metric_archive")
    return archive if statistic is None else filter_by_statistic(archive, statistic)


def _read_standard_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_standard_offers(*read_prices_and_regions(spark, data_dir))


def _read_usage_and_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_machine_usage(spark, data_dir), read_list_offers(spark, data_dir)
