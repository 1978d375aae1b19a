"""Analysis of instance types based on the price list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    ln,
    sort_array,
    struct,
)

from fleetlens.functions import sizes
from fleetlens.functions.machines import family_of
from fleetlens.functions.numbers import safe_divide
from fleetlens.operators.dominance import find_dominating_rows
from fleetlens.operators.regression import with_fitted_values
from fleetlens.plans.prices.offers import OFFER_KEY, VARIANT_COLUMNS, with_price
from fleetlens.plans.thresholds import HOURS_PER_YEAR


def build_type_catalog(offers: DataFrame) -> DataFrame:
    """Return each list offer with numeric specs and its price per vCPU and per GiB."""
    return offers.select(
        col("instancetype").alias("instance_type"),
        "region_code",
        "ratecode",
        family_of("instancetype").alias("family"),
        "vcpu",
        sizes.memory_gib("memory").alias("memory_gib"),
        sizes.local_disk_gb("storage_text").alias("local_disk_gb"),
        sizes.claimed_gbps("network_performance").alias("claimed_gbps"),
        sizes.is_burst("network_performance").alias("is_burst"),
        "price",
    ).withColumns(
        {
            "price_per_vcpu": safe_divide("price", "vcpu"),
            "price_per_gib": safe_divide("price", "memory_gib"),
        }
    )


def find_ambiguous_offers(standard_offers: DataFrame) -> DataFrame:
    """Find type/region pairs with multiple distinct standard offers, which fan out report rows."""
    return (
        standard_offers.groupBy(
            col("instancetype").alias("instance_type"), "region_code"
        )
        .agg(
            count_distinct(struct(*VARIANT_COLUMNS)).cast("int").alias("n_variants"),
            sort_array(collect_set("ratecode")).alias("ratecodes"),
            F.min("priceperunit").alias("min_price"),
            F.max("priceperunit").alias("max_price"),
            expr("min(if(priceperunit > 0, priceperunit, NULL)) AS list_price"),
        )
        .filter("n_variants > 1")
    )


def find_unmapped_locations(prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Find locations with no region code, whose instance rates cannot be joined to machines."""
    return (
        prices.filter("instance_type IS NOT NULL")
        .join(regions, "location_name", "anti")
        .groupBy("location_name")
        .agg(
            count_distinct("ratecode").alias("n_rates"),
            count_distinct("instance_type").alias("n_types"),
        )
    )


def compute_break_even(reserved_offers: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each reserved option's hourly cost and break-even utilization against on-demand."""
    option_columns = ["leasecontractlength", "purchaseoption"]
    min_fee_template = "coalesce(min(priceperunit) FILTER (WHERE unit = '{}'), 0)"
    fees = (
        reserved_offers.filter(
            "leasecontractlength IN ('1yr', '3yr') AND purchaseoption IS NOT NULL"
        )
        .filter("unit IN ('Hrs', 'Quantity')")
        .groupBy(*OFFER_KEY, *option_columns)
        .agg(
            expr(min_fee_template.format("Hrs")).alias("hourly_fee"),
            expr(min_fee_template.format("Quantity")).alias("upfront_fee"),
            expr("every(priceperunit IS NOT NULL) AS fully_priced"),
        )
        .filter("fully_priced")
    )
    term_hours = f"{HOURS_PER_YEAR} * int(left(leasecontractlength, 1))"
    return (
        with_price(fees, offers)
        .selectExpr(
            "instancetype AS instance_type",
            "region_code",
            *option_columns,
            "price AS on_demand_price",
            "hourly_fee",
            "upfront_fee",
            f"hourly_fee + upfront_fee / ({term_hours}) AS effective_hourly",
        )
        .withColumn(
            "break_even_share", safe_divide("effective_hourly", "on_demand_price")
        )
    )


def compute_pareto_frontier(offers: DataFrame) -> DataFrame:
    """Return each list offer with the number of offers that dominate it and the best of them.

    Offers are compared within a region on price, vCPU and memory.
    """
    offer_sizes = _parse_offer_sizes(offers).dropna(subset=["vcpu", "memory_gib"])
    dominance = find_dominating_rows(
        offer_sizes, "region_code", "instance_type", "price", ["vcpu", "memory_gib"]
    )
    return dominance.selectExpr(
        "region_code",
        "instance_type",
        "vcpu",
        "memory_gib",
        "price",
        "int(n_better) AS n_better",
        "best.instance_type AS best_type",
        "best.price AS best_price",
    )


def estimate_expected_prices(offers: DataFrame) -> DataFrame:
    """Estimate each list offer's price from its size with a per-region log-linear regression."""
    offer_sizes = _parse_offer_sizes(offers).filter("vcpu > 0 AND memory_gib > 0")
    features = [ln("vcpu"), ln("memory_gib"), col("has_disk").cast("double")]
    fitted = with_fitted_values(
        offer_sizes, ["region_code"], features, ln("price"), "fitted"
    )
    return fitted.selectExpr(
        *offer_sizes.columns,
        "exp(fitted) AS expected_price",
        "price / exp(fitted) AS price_ratio",
    )


def _parse_offer_sizes(offers: DataFrame) -> DataFrame:
    return offers.select(
        "region_code",
        col("instancetype").alias("instance_type"),
        "vcpu",
        sizes.memory_gib("memory").alias("memory_gib"),
        sizes.has_local_disk("storage_text").alias("has_disk"),
        "price",
    )
