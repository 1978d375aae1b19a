"""Entry points for machine inventory jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.documents import allow_duplicate_json_keys
from fleetlens.plans.inputs import read_samples_and_listings
from fleetlens.plans.inventory import coverage, lineage, listings, responses
from fleetlens.plans.metrics.collector import (
    DEFAULT_RUN_TIME,
    DEFAULT_COLLECTION_CONFIG,
)
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def flatten_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the raw JSON pages from the inventory API into the `running_machines` table.

    Machines are deduplicated across pages, keeping the most recently fetched entry. Truncated pages
    and error responses are written to `quarantined_responses` so that they can be refetched.
    """
    allow_duplicate_json_keys(spark)
    pages = read_table(spark, data_dir, "inventory_responses")
    return responses.write_inventory_tables(Warehouse.for_job(spark, output_dir), pages)


def instance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of machine type, state, zone and tags from the nightly listings.

    Each version is valid until the next one begins, which supports point-in-time lookups.
    """
    return listings.versions(read_table(spark, data_dir, "instance_listings"))


def reconcile_inventory(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find machines whose samples and listings disagree; other reports omit these machines.

    Within the run's lookback window, a running machine with no samples is 'silent'. A machine with
    samples is 'not_running' if listed only in other states, or 'never_listed' if it has no listing.
    """
    inputs = read_samples_and_listings(spark, data_dir)
    return coverage.reconcile(*inputs, *DEFAULT_COLLECTION_CONFIG.lookback(run_time))


def collector_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived `Maximum` statistic run against the inventory, per account and region.

    The collector still writes a file after a partial failure. `n_missing` counts machines listed
    as running that night but absent from the file, and `n_unexpected` counts the reverse.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    return coverage.run_coverage(
        archive, read_table(spark, data_dir, "instance_listings")
    )


def tag_coverage(
    spark: SparkSession, data_dir: str, required_keys: str = "app,env,team"
) -> DataFrame:
    """Count running machines per account with each required tag present, miscased or missing.

    Tags are needed to route recommendations to a machine's owner. `required_keys` is a
    comma-separated list. Case mismatches are counted separately because they are easy to fix.
    """
    keys = [key.strip() for key in required_keys.split(",")]
    return listings.tag_coverage(read_table(spark, data_dir, "instance_listings"), keys)


def volume_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common `lineage_id` to machines that are connected through shared volumes.

    A replacement machine has a new ID but the same volumes, so a lineage is one workload over time.
    """
    return lineage.volume_lineages(read_table(spark, data_dir, "instance_listings"))
