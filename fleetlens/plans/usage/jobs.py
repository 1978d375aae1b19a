"""Job entry points for time series analysis of machine utilization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.inputs import (
    read_current_rows,
    read_list_offers,
    read_period_rows,
    read_samples_and_listings,
)
from fleetlens.plans.metrics.archive import period_rows
from fleetlens.plans.thresholds import UNDERUSED_CPU
from fleetlens.plans.usage import applications, cycles, peaks, resizes, shifts
from fleetlens.sources.tables import read_table


def spiky_machines(
    spark: SparkSession, data_dir: str, cpu_threshold: float = UNDERUSED_CPU
) -> DataFrame:
    """List machines that reach the CPU threshold, but in fewer than 5% of their half-hour periods.

    The peak report excludes them, but they could be downsized if the spikes were rescheduled or
    tolerated. Each row includes the number of high-CPU periods and days, and the time of the peak.
    """
    return peaks.spiky_machines(read_current_rows(spark, data_dir), cpu_threshold)


def cpu_saturation_episodes(
    spark: SparkSession, data_dir: str, min_periods: int = 4
) -> DataFrame:
    """List episodes of at least `min_periods` consecutive half hours at or above 90% CPU.

    The machine's workload was probably delayed during these episodes.
    """
    return peaks.find_saturation_episodes(
        read_period_rows(spark, data_dir), min_periods
    )


def sustained_cpu_peak(
    spark: SparkSession, data_dir: str, n_periods: int = 6
) -> DataFrame:
    """Compute the highest CPU level each machine sustained for `n_periods` consecutive half hours.

    Unlike the raw peak, this is not driven by short spikes such as a reboot or a backup.
    """
    return peaks.compute_sustained_peak(read_current_rows(spark, data_dir), n_periods)


def spike_free_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's peak and mean CPU after sigma clipping.

    Readings more than three standard deviations above the mean are removed iteratively until none
    remain. A steady machine keeps its true peak, which a fixed percentile would underestimate.
    """
    return peaks.compute_sigma_clipped_peak(read_current_rows(spark, data_dir))


def credit_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of CPU credit exhaustion for each burstable machine.

    A machine without credits is throttled, so it looks underused when it needs a larger type.
    """
    return peaks.summarize_credit_exhaustion(read_period_rows(spark, data_dir))


def off_hours_schedule(
    spark: SparkSession, data_dir: str, quiet_cpu: float = 10.0
) -> DataFrame:
    """Recommend weekday and weekend hours (UTC) during which each machine could be stopped.

    An hour qualifies if it has at least four readings, all below `quiet_cpu`. Machines that are
    never busy are excluded; see the `idle_machines` job.
    """
    offers = read_list_offers(spark, data_dir)
    return cycles.find_off_hours(read_current_rows(spark, data_dir), offers, quiet_cpu)


def cpu_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List half-hour periods where a machine's CPU was far from its baseline for that hour.

    The baseline is a median, so nightly jobs count as normal and one incident does not mask another.
    """
    return cycles.detect_anomalies(read_period_rows(spark, data_dir))


def usage_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Group machines into `k` clusters by their mean CPU in each hour of the day.

    Machines with the same pattern, such as office hours or nightly batch, can then share a policy.
    `distance` measures how far a machine is from its cluster centroid.
    """
    return cycles.cluster_daily_curves(read_period_rows(spark, data_dir), k)


def forecast_cpu(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 24)
) -> DataFrame:
    """Forecast each machine's CPU for the 48 half hours of `day`, using only earlier readings.

    For evaluation, the output includes the machine's historical mean and the actual reading, if
    available. Each machine needs at least two days' worth of readings.
    """
    return cycles.forecast_cpu_by_slot(read_period_rows(spark, data_dir), day)


def load_change_points(
    spark: SparkSession, data_dir: str, min_shift: float = 5.0
) -> DataFrame:
    """Detect each machine's latest CPU change point and summarize its load since then.

    A change point is a persistent shift of at least `min_shift` percentage points. Readings from
    before a release or migration distort sizing, so each row compares the current regime's p95
    with the overall p95.
    """
    return shifts.detect_current_regimes(read_period_rows(spark, data_dir), min_shift)


def app_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many vCPUs each application could free by pooling its machines.

    Sized individually, the machines need `sum_of_peaks`. Pooled, they need only `peak_of_sum`, the
    highest combined load in any half hour. `peak_vcpu` is their peak provisioned capacity.
    """
    offers = read_list_offers(spark, data_dir)
    return applications.compute_coincident_peaks(
        _read_app_periods(spark, data_dir), offers
    )


def correlated_machines(
    spark: SparkSession,
    data_dir: str,
    min_common: int = 96,
    min_correlation: float = 0.8,
) -> DataFrame:
    """List pairs of machines in the same application with correlated CPU utilization.

    These pairs do not benefit from sharing a host. The Pearson correlation is computed exactly over
    the half-hour periods in which both machines have a reading.
    """
    periods = _read_app_periods(spark, data_dir)
    return applications.find_correlated_machines(periods, min_common, min_correlation)


def resize_effects(spark: SparkSession, data_dir: str, hours: int = 48) -> DataFrame:
    """Compare p95 and peak CPU in the `hours` before and after each instance type change.

    The interval between the two listings is excluded because its instance type is unknown.
    """
    listings = read_table(spark, data_dir, "instance_listings")
    return resizes.compute_resize_effects(
        listings, read_table(spark, data_dir, "metric_archive"), hours
    )


def usage_by_type_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw CPU samples by day, account and instance type as of the sample time.

    A collector run labels all five days with the final instance type, which is wrong after a
    resize. Samples with no listing in the preceding two days get a null account and type.
    """
    return resizes.aggregate_usage_by_effective_type(
        *read_samples_and_listings(spark, data_dir)
    )


def _read_app_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "metric_archive")
    return period_rows(applications.with_short_tags(archive))
