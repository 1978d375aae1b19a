"""On-demand fleet cost and the impact of price or region changes.

Rows are pre-aggregated by machine, or by instance type and region, before the join to prices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    grouping_id,
    inline_outer,
    posexplode,
    struct,
)

from fleetlens.functions.clock import utc_date
from fleetlens.functions.machines import parse_tags
from fleetlens.operators.rows import first_per_key
from fleetlens.plans.metrics.archive import HOURS_PER_PERIOD, restore_long_tags
from fleetlens.plans.prices.offers import OFFER_KEY, with_price
from fleetlens.plans.thresholds import HOURS_PER_MONTH
from fleetlens.sources.scratch import materialize

_HOURS_EXPR = f"count(*) * {HOURS_PER_PERIOD}D AS hours"
_COST_EXPR = "coalesce(sum(hours * price), 0) AS cost"


def cost_rollup(periods: DataFrame, offers: DataFrame) -> DataFrame:
    """Roll up hours, cost and mean CPU by account, region and type, including a grand total."""
    rollup_cols = ["accountid", "region_code", "instancetype"]
    usage = periods.groupBy("instanceid", *rollup_cols).agg(
        expr(_HOURS_EXPR), F.sum("cpu").alias("cpu_sum"), count("cpu").alias("n_cpu")
    )
    # A zero-hour placeholder row ensures the grand total is emitted even for empty input.
    placeholder = periods.sparkSession.range(1).selectExpr("0D AS hours")
    return (
        with_price(usage, offers, how="left")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count_distinct("instanceid").alias("n_machines"),
            F.sum("hours").alias("hours"),
            expr("sum(if(price IS NULL, hours, 0)) AS unpriced_hours"),
            expr(_COST_EXPR),
            expr("try_divide(sum(cpu_sum), sum(n_cpu)) AS avg_cpu"),
        )
        .filter("depth = 0 OR n_machines > 0")
        .select(
            "depth",
            *rollup_cols,
            "n_machines",
            "hours",
            "unpriced_hours",
            "cost",
            "avg_cpu",
        )
    )


def cost_by_tag(
    periods: DataFrame, offers: DataFrame, tags_from: DataFrame | None = None
) -> DataFrame:
    """Attribute full hours and cost to each tag; untagged usage gets a null key and value.

    If `periods` has digests in place of long tags, pass the archive as `tags_from` to restore them.
    """
    usage = periods.groupBy("instanceid", "instancetags", *OFFER_KEY).agg(
        expr(_HOURS_EXPR)
    )
    if tags_from is not None:
        usage = restore_long_tags(usage, tags_from)
    return (
        with_price(usage, offers, how="left")
        .select("*", inline_outer(parse_tags("instancetags")))
        .groupBy("tag_key", "tag_value")
        .agg(
            count_distinct("instanceid").alias("n_machines"),
            F.sum("hours").alias("hours"),
            expr(_COST_EXPR),
        )
    )


def daily_changes(periods: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare hours and cost with the previous day, by account, date and `cause`.

    Each machine-day is exploded into its own date and the next one, which avoids a self-join.
    """
    machine_keys = ["accountid", "instanceid"]
    day = utc_date("period_time").alias("day")
    usage = materialize(
        periods.groupBy(*machine_keys, day, *OFFER_KEY).agg(
            expr(_HOURS_EXPR), F.max("period_time").alias("latest")
        )
    )
    first_day, last_day = usage.agg(F.min("day"), F.max("day")).first()
    agg_exprs = {
        "hours": "sum(hours)",
        "cost": "sum(hours * price)",
        "type": "max_by(instancetype, latest)",
    }
    day_over_day_aggs = [
        expr(f"{agg_expr} FILTER (WHERE age = {day_offset}) AS {prefix}{name}")
        for name, agg_expr in agg_exprs.items()
        for day_offset, prefix in [(1, "previous_"), (0, "")]
    ]
    cause_expr = """
        CASE WHEN previous_hours IS NULL THEN 'started'
             WHEN hours IS NULL THEN 'ended'
             WHEN type != previous_type THEN 'resized'
             WHEN hours != previous_hours THEN 'hours_changed'
             ELSE 'steady' END AS cause
    """
    sum_cols = ["previous_hours", "hours", "previous_cost", "cost"]
    return (
        with_price(usage, offers, how="left")
        .select(
            "*", posexplode(array("day", date_add("day", 1))).alias("age", "usage_date")
        )
        .filter((col("usage_date") > first_day) & (col("usage_date") <= last_day))
        .groupBy(*machine_keys, "usage_date")
        .agg(*day_over_day_aggs)
        .groupBy("accountid", "usage_date", expr(cause_expr))
        .agg(
            count("*").alias("n_machines"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .fillna(0.0, sum_cols)
    )


def price_change_impact(
    running: DataFrame, offers: DataFrame, downloaded_rates: DataFrame
) -> DataFrame:
    """Compute the hourly cost of each account's running machines at list and latest prices."""
    latest_rates = first_per_key(
        downloaded_rates.filter("priceperunit > 0"),
        ["ratecode"],
        desc("effectivedate"),
        "priceperunit",
    ).selectExpr("ratecode", "effectivedate AS new_date", "priceperunit")
    repriced_offers = offers.join(latest_rates, "ratecode", "left").withColumn(
        "new_price", expr("if(new_date > effectivedate, priceperunit, price)")
    )
    return (
        with_price(_count_machines(running, "account_id"), repriced_offers, "new_price")
        .groupBy("account_id")
        .agg(
            expr("sum(n_machines) AS n_machines"),
            expr("sum(if(new_price < price, n_machines, 0)) AS n_cheaper"),
            expr("sum(if(new_price > price, n_machines, 0)) AS n_dearer"),
            expr("sum(n_machines * price) AS old_hourly"),
            expr("sum(n_machines * new_price) AS new_hourly"),
        )
    )


def regional_gaps(running: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute monthly savings from moving to the cheapest region, per instance type and region."""
    cheapest = F.min(struct("price", "region_code")).over(
        Window.partitionBy("instancetype")
    )
    offers_with_cheapest = offers.withColumn("cheapest", cheapest)
    return with_price(
        _count_machines(running), offers_with_cheapest, "cheapest"
    ).selectExpr(
        "instancetype AS instance_type",
        "region_code",
        "n_machines",
        "price",
        "if(price = cheapest.price, region_code, cheapest.region_code) AS cheapest_region",
        "cheapest.price AS cheapest_price",
        f"{HOURS_PER_MONTH} * n_machines * (price - cheapest.price) AS monthly_saving",
    )


def _count_machines(running: DataFrame, *group_keys: str) -> DataFrame:
    renamed = running.withColumnRenamed("instance_type", "instancetype")
    return renamed.groupBy(*group_keys, *OFFER_KEY).agg(count("*").alias("n_machines"))
