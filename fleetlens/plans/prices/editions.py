"""Price list updates: the current record and price history of each rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lag, lead, lit

from fleetlens.functions.numbers import finite, is_finite
from fleetlens.operators.rows import first_per_key
from fleetlens.operators.sequences import number_streaks
from fleetlens.sources.warehouse import WHOLE_TABLE, Partitions, StoredTable, Warehouse


def get_current_prices_table(warehouse: Warehouse) -> StoredTable:
    """Return `current_prices`: one row per rate, with price_list, download and lineage columns."""
    return warehouse.table("current_prices")


def merge_rates(
    table: StoredTable, price_list: DataFrame, downloaded_rates: DataFrame
) -> None:
    """Upsert the loaded price list and downloaded rates into the table.

    Keep each rate's record with the latest effective date. Ties prefer a download, then the later
    file, then the later record. This total ordering makes the merge idempotent and independent of
    load order.
    """
    list_rates = price_list.withColumn("priceperunit", finite("priceperunit"))
    precedence = [
        desc_nulls_last(name) for name in ("effectivedate", "file_id", "record_no")
    ]

    def build_merged_rates() -> tuple[DataFrame, Partitions]:
        rates = list_rates.unionByName(downloaded_rates, allowMissingColumns=True)
        if table.exists():
            rates = table.read().unionByName(rates, allowMissingColumns=True)
        return first_per_key(rates, ["ratecode"], *precedence), WHOLE_TABLE

    table.update(build_merged_rates)


def classify_rate_changes(current_rates: DataFrame, price_list: DataFrame) -> DataFrame:
    """Label each current rate as inserted, repriced or unchanged in price against the list."""
    baseline_prices = price_list.groupBy("ratecode").agg(
        lit(True).alias("listed"), F.min(finite("priceperunit")).alias("listed_price")
    )
    return current_rates.join(baseline_prices, "ratecode", "left").selectExpr(
        "ratecode",
        "sku",
        "termtype",
        "effectivedate",
        "unit",
        "priceperunit",
        "location_name",
        "instance_type",
        "vcpu",
        "memory",
        "tenancy",
        "operating_system",
        "pre_installed_sw",
        "file_id",
        "CASE WHEN listed IS NULL THEN 'inserted' WHEN priceperunit <=> listed_price"
        " THEN 'same_price' ELSE 'repriced' END AS change_kind",
    )


def build_price_versions(
    price_list: DataFrame, downloaded_rates: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history per rate, merging consecutive editions with the same price."""
    columns = ["ratecode", "effectivedate", "priceperunit"]
    prices_by_date = (
        price_list.filter(is_finite("priceperunit"))
        .select(*columns)
        .union(downloaded_rates.select(*columns))
        .groupBy("ratecode", "effectivedate")
        .agg(F.min("priceperunit").alias("price"))
    )
    versioned_prices = number_streaks(
        prices_by_date,
        ["ratecode"],
        "effectivedate",
        lambda previous: col("price") == previous("price"),
        "version_no",
    )
    version_window = Window.partitionBy("ratecode").orderBy("version_no")
    return (
        versioned_prices.groupBy("ratecode", "version_no", "price")
        .agg(
            F.min("effectivedate").alias("valid_from"),
            expr("int(count(*)) AS n_editions"),
        )
        .select(
            "ratecode",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            col("price").alias("priceperunit"),
            lag("price").over(version_window).alias("previous_price"),
            "n_editions",
        )
    )
