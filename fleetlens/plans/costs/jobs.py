"""Entry points for cost analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.costs import reservations, spend
from fleetlens.plans.inputs import (
    read_downloads,
    read_list_offers,
    read_period_rows,
    read_prices_and_regions,
    read_running_machines,
)
from fleetlens.plans.metrics.archive import period_rows, with_tag_digests
from fleetlens.plans.prices.offers import list_offers, get_reserved_prices
from fleetlens.sources.tables import read_table


def fleet_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours, list cost and mean CPU by account, region and instance type.

    `depth` ranges from 0 for the grand total to 3 for the finest grain. Usage of instance types
    without a price is reported as `unpriced_hours` and adds no cost.
    """
    return spend.cost_rollup(
        read_period_rows(spark, data_dir), read_list_offers(spark, data_dir)
    )


def cost_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours and list cost by tag key and value for team and application chargeback.

    A machine's full cost is attributed to each of its tags, so summing across keys double-counts.
    Untagged usage is reported under a null key.
    """
    archive = read_table(spark, data_dir, "metric_archive")
    periods = period_rows(with_tag_digests(archive))
    return spend.cost_by_tag(
        periods, read_list_offers(spark, data_dir), tags_from=archive
    )


def daily_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's day-over-day change in list cost by cause.

    Each machine is assigned one `cause`: started, ended, resized, hours_changed or steady. Summed
    over all causes, `previous_cost` and `cost` equal the totals for the two days.
    """
    return spend.daily_changes(
        read_period_rows(spark, data_dir), read_list_offers(spark, data_dir)
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of each account's running machines at current and latest downloaded prices.

    Previews the effect of a new price list version on the hourly bill before it is merged.
    """
    running = read_running_machines(spark, data_dir)
    offers = read_list_offers(spark, data_dir)
    return spend.price_change_impact(
        running, offers, read_downloads(spark, data_dir).rates()
    )


def regional_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest region and the monthly savings for each instance type and region in use.

    The savings are an upper bound; `fleet_migration_plan` takes service limits into account.
    """
    running = read_running_machines(spark, data_dir)
    offers = read_list_offers(spark, data_dir)
    return spend.regional_gaps(running, offers)


def reservation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the number of one-year reservations that minimizes the cost of historical usage.

    Returns one row per account, region and instance type. Reservations are billed even if unused,
    and machines beyond the reserved count are billed at the list price.
    """
    price_tables = read_prices_and_regions(spark, data_dir)
    periods = read_period_rows(spark, data_dir)
    return reservations.reservation_plan(
        periods, list_offers(*price_tables), get_reserved_prices(*price_tables)
    )
