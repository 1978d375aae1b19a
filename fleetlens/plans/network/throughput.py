"""Reports on landed throughput tests. Each test is a document with one interval per minute."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    try_divide,
)

from fleetlens.functions import with_column_evaluated_once
from fleetlens.functions.clock import MINUTE
from fleetlens.functions.numbers import array_sum, finite, is_finite, safe_divide
from fleetlens.functions.rates import BITS_PER_MEBIBIT, gbps
from fleetlens.functions.sizes import claimed_gbps
from fleetlens.operators.percentiles import exact_percentiles
from fleetlens.plans.prices.offers import with_price
from fleetlens.plans.thresholds import PERCENTILE_ACCURACY

REGION_TYPE_KEY = ["region_code", "instancetype"]

# A test is throttled if its last three or more values are below this fraction of its initial peak.
THROTTLING_RATIO = 0.75


def explode_throughput(docs: DataFrame) -> DataFrame:
    """Explode tests to one row per interval with a nullable `bps` (bits per second) column."""
    intervals = docs.select(
        *REGION_TYPE_KEY, explode("intervals.sum.bits_per_second").alias("bps")
    )
    return intervals.withColumn("bps", finite("bps"))


def type_bandwidths(docs: DataFrame) -> DataFrame:
    """Compute `bandwidth`, the median bits per second of each tested type across all regions."""
    return exact_percentiles(
        explode_throughput(docs), ["instancetype"], "bps", {"bandwidth": 50}
    )


def regional_bandwidths(docs: DataFrame) -> DataFrame:
    """Compute `regional_bandwidth`, the median bits per second of each tested region and type."""
    return exact_percentiles(
        explode_throughput(docs), REGION_TYPE_KEY, "bps", {"regional_bandwidth": 50}
    )


def flatten_intervals(docs: DataFrame) -> DataFrame:
    """Flatten tests to one row per interval, with a 1-based index in `counter`."""
    intervals = docs.select(
        "doc_id",
        *REGION_TYPE_KEY,
        "test_start.timesecs",
        size("intervals").alias("n_intervals"),
        "intervals",
    ).select("*", posexplode("intervals").alias("earlier", "item"))
    return intervals.select(
        "doc_id",
        (col("earlier") + 1).alias("counter"),
        *REGION_TYPE_KEY,
        "n_intervals",
        expr(f"timestamp_seconds(timesecs + earlier * {MINUTE}) AS interval_start"),
        finite("item.sum.seconds").alias("seconds"),
        gbps(finite("item.sum.bits_per_second")).alias("gbps"),
        "item.sum.retransmits",
        expr("coalesce(array_size(item.streams), 0) AS n_streams"),
    )


def build_throughput_report(
    docs: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Report min, max, mean and p95 Gbps per region and type (p95 rank error <= 1 / accuracy)."""
    return (
        explode_throughput(docs)
        .groupBy(col("region_code").alias("region"), "instancetype")
        .agg(
            gbps(F.min("bps")).alias("min"),
            gbps(F.max("bps")).alias("max"),
            gbps(avg("bps")).alias("avg"),
            gbps(percentile_approx("bps", 0.95, accuracy)).alias("p95"),
        )
        .select("min", "max", "avg", "p95", "region", "instancetype")
        .orderBy("region", "instancetype")
    )


def build_full_run_report(docs: DataFrame, n_intervals: int = 60) -> DataFrame:
    """Report throughput, with an exact p95, for tests that have exactly `n_intervals` intervals."""
    intervals = explode_throughput(
        docs.filter(size("intervals.sum.bits_per_second") == n_intervals)
    )
    stats = exact_percentiles(
        intervals,
        REGION_TYPE_KEY,
        "bps",
        {"p95": 95},
        expr(f"sum(weight) DIV {n_intervals} AS n_tests"),
        F.min("bps").alias("min"),
        F.max("bps").alias("max"),
        expr("sum(bps * weight) / sum(weight) FILTER (WHERE bps IS NOT NULL) AS avg"),
    )
    gbps_columns = (gbps(name).alias(name) for name in ("min", "max", "avg", "p95"))
    return stats.select(
        col("region_code").alias("region"), "instancetype", "n_tests", *gbps_columns
    ).orderBy("region", "instancetype")


def compute_headroom(usage: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each machine's peak rate with its type's regional median, or else its global one."""
    # Emit each value twice: under its region, and under a null region for the type's global median.
    region_or_null = expr("explode(array(region_code, NULL))")
    exploded = explode_throughput(docs).withColumn("region_code", region_or_null)
    medians = exact_percentiles(exploded, REGION_TYPE_KEY, "bps", {"bps": 50})
    regional_medians = medians.withColumnRenamed("bps", "in_region")
    global_medians = medians.filter("region_code IS NULL").selectExpr(
        "instancetype", "bps AS anywhere"
    )
    return (
        usage.filter("peak_mbps IS NOT NULL")
        .join(regional_medians, REGION_TYPE_KEY, "left")
        .join(global_medians, "instancetype", "left")
        .selectExpr(
            "instanceid",
            "instancetype",
            "region_code",
            "peak_mbps",
            f"coalesce(in_region, anywhere) / {BITS_PER_MEBIBIT} AS capacity_mbps",
            "CASE WHEN in_region IS NOT NULL THEN 'region' WHEN anywhere IS NOT NULL THEN 'type'"
            " ELSE 'untested' END AS basis",
        )
        .withColumn("used_share", safe_divide("peak_mbps", "capacity_mbps"))
    )


def rank_by_price_performance(docs: DataFrame, offers: DataFrame) -> DataFrame:
    """Rank each region's tested types by median Gbps per unit of hourly price."""
    medians = exact_percentiles(
        explode_throughput(docs).dropna(), REGION_TYPE_KEY, "bps", {"bps": 50}
    )
    rank_window = Window.partitionBy("region_code").orderBy(
        desc("gbps_per_price"), "instancetype"
    )
    return (
        with_price(medians, offers, "network_performance")
        .select(
            *REGION_TYPE_KEY,
            gbps("bps").alias("median_gbps"),
            "price",
            claimed_gbps("network_performance").alias("claimed_gbps"),
        )
        .withColumn("claim_share", safe_divide("median_gbps", "claimed_gbps"))
        .withColumn("gbps_per_price", safe_divide("median_gbps", "price"))
        .withColumn("position", row_number().over(rank_window))
    )


def detect_throttling(docs: DataFrame) -> DataFrame:
    """Find the initial burst rate and the start of any sustained drop in tests with 6+ values."""
    indexed_rates = transform(
        "intervals.sum.bits_per_second",
        lambda bps, index: struct(bps.alias("bps"), (index + 1).alias("minute")),
    )
    points = F.filter(indexed_rates, lambda point: is_finite(point["bps"]))
    is_below_threshold = f"p.bps < {THROTTLING_RATIO}D * opening"
    last_unthrottled_pos = (
        f"array_max(transform(points, (p, i) -> if({is_below_threshold}, 0, i + 1)))"
    )
    return (
        with_column_evaluated_once(docs, "points", points)
        .filter("size(points) >= 6")
        .withColumn("opening", expr("array_max(slice(points.bps, 1, 3))"))
        .withColumn(
            "tail", expr(f"slice(points, {last_unthrottled_pos} + 1, size(points))")
        )
        .withColumn("throttled", size("tail") >= 3)
        .withColumn("steady", expr("if(throttled, tail, points).bps"))
        .select(
            "doc_id",
            *REGION_TYPE_KEY,
            gbps("opening").alias("opening_gbps"),
            "throttled",
            expr("if(throttled, get(tail, 0).minute, NULL) AS throttle_minute"),
            gbps(array_sum("steady") / size("steady")).alias("sustained_gbps"),
        )
    )


def compute_stream_fairness(docs: DataFrame) -> DataFrame:
    """Compute Jain's fairness index of parallel stream throughput, per region and type."""
    intervals = docs.select(
        *REGION_TYPE_KEY, explode("intervals.streams").alias("streams")
    )
    intervals = with_column_evaluated_once(
        intervals, "rates", F.filter("streams.bits_per_second", is_finite)
    )
    retransmits = expr(
        "aggregate(streams.retransmits, 0L, (total, n) -> total + coalesce(n, 0))"
    )
    sum_of_squares = aggregate("rates", lit(0.0), lambda total, bps: total + bps * bps)
    return (
        intervals.filter(
            "size(rates) >= 2 AND (array_min(rates) != 0 OR array_max(rates) != 0)"
        )
        .withColumn(
            "fairness",
            try_divide(array_sum("rates") ** 2, size("rates") * sum_of_squares),
        )
        .groupBy(*REGION_TYPE_KEY)
        .agg(
            count("*").alias("n_intervals"),
            avg("fairness").alias("avg_fairness"),
            F.min("fairness").alias("min_fairness"),
            gbps(F.max(array_max("rates"))).alias("max_stream_gbps"),
            F.sum(retransmits).alias("retransmits"),
        )
    )
