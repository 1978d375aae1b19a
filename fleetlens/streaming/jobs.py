"""Entry points for streaming jobs.

Each job processes the files that have arrived since its last run with the same `output_dir` and
returns the updated table. Set `runner.INTERVAL_SETTING` to keep a job running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.documents import allow_duplicate_json_keys
from fleetlens.plans.inputs import read_list_offers, read_running_machines
from fleetlens.plans.thresholds import UNDERUSED_CPU
from fleetlens.sources.tables import stream_table
from fleetlens.sources.warehouse import Warehouse
from fleetlens.streaming import cpu_alerts, inventory, limits, network, samples


def stream_period_maxima(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `period_maxima` with each metric's maximum per instance and 30-minute period.

    The table is fresher than a collector run, and samples days late still update their period.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "metric_samples", whole_backlog=True)
    return samples.upsert_period_maxima(warehouse, stream_df)


def stream_land_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write usable samples to `landed_samples` by date, deduplicated to avoid double counting.

    Duplicates are dropped however late they arrive. Invalid samples go to `unusable_samples`.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    return samples.land_samples(
        warehouse, stream_table(spark, data_dir, "metric_samples")
    )


def stream_low_cpu_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cpu_threshold: float = UNDERUSED_CPU,
) -> DataFrame:
    """Update `low_cpu_watchlist` with the priced, running instances that are downsizing candidates.

    A single sample at or above `cpu_threshold` permanently removes an instance from the list.
    """
    return samples.update_low_cpu_watchlist(
        Warehouse.for_job(spark, output_dir),
        stream_table(spark, data_dir, "metric_samples"),
        read_running_machines(spark, data_dir),
        read_list_offers(spark, data_dir),
        cpu_threshold,
    )


def stream_cpu_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `cpu_spells` and return alerts for CPU saturation episodes lasting at least an hour.

    An episode raises only one alert, however long it is. Late samples may extend or merge episodes.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    return cpu_alerts.maintain_cpu_alerts(
        warehouse, stream_table(spark, data_dir, "metric_samples")
    )


def stream_network_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `network_rates` with Mbps per instance and timestamp once both directions arrive.

    Inbound and outbound bytes are separate samples, which may arrive days apart.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "metric_samples", whole_backlog=True)
    return samples.upsert_network_rates(warehouse, stream_df)


def stream_current_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `current_inventory` with each instance's latest listing and first-seen timestamp.

    Terminated instances are deleted, and an older listing arriving late does not reinsert them.
    """
    listings = stream_table(spark, data_dir, "instance_listings")
    return inventory.maintain_current_inventory(
        Warehouse.for_job(spark, output_dir), listings
    )


def stream_network_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `network_statistics` with min, max and mean Gbps per region and instance type.

    Each readable test upload is counted once; the rest are quarantined in `unreadable_tests`.
    """
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse.for_job(spark, output_dir)
    return network.maintain_network_statistics(
        warehouse, stream_table(spark, data_dir, "speed_tests")
    )


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update `limit_alerts` with a row each time a limit becomes ample, tight or reached.

    Only level changes are recorded, so a limit that stays tight is reported once. Checks are
    ordered by event time, not arrival time.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    return limits.maintain_limit_alerts(
        warehouse, stream_table(spark, data_dir, "limit_checks")
    )
