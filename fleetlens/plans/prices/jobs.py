"""Entry points for pricing jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.inputs import (
    read_downloads,
    read_list_offers,
    read_prices_and_regions,
)
from fleetlens.plans.prices import analysis, downloads, editions
from fleetlens.plans.prices.offers import list_offers, get_standard_offers
from fleetlens.sources.landed import to_price_list
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def ingest_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded CSV price files into the Parquet table `prices`.

    Columns are matched by header because their order varies between downloads. A pipe-delimited
    copy is staged as `temp_prices`, and records that do not match their header go to
    `quarantined_price_records`. Returns one row per valid record, with the columns reports use.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    prices = downloads.ingest_downloads(warehouse, read_downloads(spark, data_dir))
    return to_price_list(prices, keep=downloads.RECORD_KEY).drop(
        "currency",
        "leasecontractlength",
        "purchaseoption",
        "product_family",
        "instance_family",
    )


def convert_staged_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    already_staged: bool = False,
) -> DataFrame:
    """Convert the staging table `temp_prices` to the typed table `prices`, and report data loss.

    Returns one row per column with non-null counts before and after: an unparseable price, vCPU
    count or date becomes null. The downloads are staged first unless `already_staged` is set, in
    which case only `temp_prices` in `output_dir` is read.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    if not already_staged:
        downloads.stage_downloads(warehouse, read_downloads(spark, data_dir))
    downloads.convert_staged(warehouse)
    return downloads.reconcile_conversion(warehouse)


def infer_price_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the price downloads to detect schema drift.

    Returns one row per column name with its file count, position range, and the narrowest of
    bigint, double and string that holds all its values.
    """
    return read_downloads(spark, data_dir).describe_columns()


def upsert_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the loaded price list and the downloads into `current_prices`.

    Each rate keeps the record with its latest effective date, so downloads may be loaded in any
    order and more than once. Returns every rate, marked as inserted, repriced or unchanged in price
    against the loaded list.
    """
    table = editions.get_current_prices_table(Warehouse.for_job(spark, output_dir))
    price_list = read_table(spark, data_dir, "price_list")
    editions.merge_rates(table, price_list, read_downloads(spark, data_dir).rates())
    return editions.classify_rate_changes(table.read(), price_list)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rate's price history with validity ranges, for pricing historical usage.

    Consecutive editions with the same price form one version; the latest version is open-ended.
    """
    price_list = read_table(spark, data_dir, "price_list")
    return editions.build_price_versions(
        price_list, read_downloads(spark, data_dir).rates()
    )


def ambiguous_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instance types with multiple offers in a region, which duplicate machines in reports.

    The reports emit one row per machine and distinct standard offer. This lists the type/region
    pairs that have more than one, with their rate codes and price range.
    """
    return analysis.find_ambiguous_offers(
        get_standard_offers(*read_prices_and_regions(spark, data_dir))
    )


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List locations in the loaded price list or any download that are missing from region_names.

    Machines in these locations cannot be priced until the mapping is added to that table.
    """
    price_list, regions = read_prices_and_regions(spark, data_dir)
    downloaded_rates = (
        read_downloads(spark, data_dir).rates().select(*price_list.columns)
    )
    return analysis.find_unmapped_locations(price_list.union(downloaded_rates), regions)


def machine_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric memory, disk and bandwidth specs and unit prices per type and region.

    The price list stores specs as text such as '2 x 720 SSD', which cannot be compared or sorted.
    """
    return analysis.build_type_catalog(read_list_offers(spark, data_dir))


def reservation_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of time a machine must run for a reservation to break even.

    One row per type, region, term and purchase option. The upfront fee is amortized over the term.
    """
    tables = read_prices_and_regions(spark, data_dir)
    return analysis.compute_break_even(
        get_standard_offers(*tables, "Reserved"), list_offers(*tables)
    )


def price_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify instance types that are Pareto-dominated on price, vCPU and memory.

    Returns one row per type and region, with the number of offers that dominate it and the
    cheapest of them.
    """
    return analysis.compute_pareto_frontier(read_list_offers(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instance type's price with the expected price for its size and region.

    A log-linear fit on vCPU, memory and local disk gives `expected_price`. A `price_ratio` well
    above 1 means the type is expensive for its size, and well below 1 means it is cheap.
    """
    return analysis.estimate_expected_prices(read_list_offers(spark, data_dir))
