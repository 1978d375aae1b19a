"""Selection of the price list rates used to price machines.

Offers join to machines on `instancetype` and `region_code`. No broadcast hints are used: Spark
measures these small tables and broadcasts them only if they are below its size threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlens.functions.numbers import finite
from fleetlens.operators.rows import first_per_key

OFFER_KEY = ["instancetype", "region_code"]

# Filters that define a standard offer: shared tenancy, Linux and no pre-installed software.
STANDARD_OFFER_FILTERS = {
    "servicecode": "AmazonEC2",
    "tenancy": "Shared",
    "operating_system": "Linux",
    "pre_installed_sw": "NA",
}

# Offer columns shown in reports. A machine gets one row per distinct combination.
VARIANT_COLUMNS = [
    "vcpu",
    "memory",
    "storage_text",
    "network_performance",
    "processor_architecture",
    "priceperunit",
]


def get_standard_offers(
    prices: DataFrame, regions: DataFrame, term_type: str = "OnDemand"
) -> DataFrame:
    """Return a term type's standard rates in mapped locations, at any price, keeping duplicates."""
    predicate = " AND ".join(
        f"{name} = '{value}'" for name, value in STANDARD_OFFER_FILTERS.items()
    )
    return (
        prices.filter(f"{predicate} AND instance_type IS NOT NULL")
        .filter(col("termtype") == term_type)
        .join(regions, "location_name")
        .withColumnRenamed("instance_type", "instancetype")
        .withColumn("priceperunit", finite("priceperunit"))
    )


def list_offers(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the on-demand offer with the lowest positive hourly `price` per type and region."""
    paid_offers = get_standard_offers(prices, regions).filter("priceperunit > 0")
    cheapest_offers = first_per_key(paid_offers, OFFER_KEY, "priceperunit", "ratecode")
    return cheapest_offers.withColumnRenamed("priceperunit", "price")


def get_reserved_prices(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the lowest one-year, no-upfront hourly `reserved_price` per type and region."""
    return (
        get_standard_offers(prices, regions, "Reserved")
        .filter("leasecontractlength = '1yr' AND purchaseoption = 'No Upfront'")
        .filter("unit = 'Hrs' AND priceperunit > 0")
        .groupBy(*OFFER_KEY)
        .agg(F.min("priceperunit").alias("reserved_price"))
    )


def with_price(
    machines: DataFrame, offers: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its list offer, adding `price` and any requested attributes."""
    return machines.join(
        offers.select(*OFFER_KEY, "price", *attributes), OFFER_KEY, how
    )
