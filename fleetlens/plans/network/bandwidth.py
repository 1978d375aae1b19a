"""Estimate the peak throughput of every offer, tested or not."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, exp, expr, lit, ln

from fleetlens.functions.clock import as_utc
from fleetlens.functions.numbers import is_finite
from fleetlens.functions.rates import gbps
from fleetlens.functions.sizes import claimed_gbps
from fleetlens.plans.prices.offers import OFFER_KEY
from fleetlens.sources.scratch import materialize

# Grouping keys for offers, from coarsest to finest.
HIERARCHY_LEVELS = [
    ["network_performance"],
    ["network_performance", "vcpu"],
    ["network_performance", "vcpu", "instancetype"],
]
# Weight of the parent level's estimate, in tests. Small because variance within a type is low.
PRIOR_WEIGHT = 0.1


def predict_peak_bandwidth(
    docs: DataFrame, offers: DataFrame, train_before: datetime
) -> DataFrame:
    """Compute `predicted_gbps` per list offer, training only on tests begun before `train_before`.

    The model is a hierarchical mean of log peaks. The prior is the bandwidth advertised in the
    price list, falling back to the global training mean. Each level moves the estimate towards its
    group mean, weighted by the group's test count, so untested types inherit the estimate of the
    most similar types.
    """
    finite_bps = F.filter("intervals.sum.bits_per_second", is_finite)
    test_stats = (
        docs.select(
            *OFFER_KEY,
            ln(gbps(array_max(finite_bps))).alias("log_peak"),
            (col("test_start.timesecs") < as_utc(train_before).timestamp()).alias(
                "trains"
            ),
        )
        .groupBy(*OFFER_KEY)
        .agg(
            expr("count(log_peak) FILTER (WHERE trains) AS n_train"),
            expr("count(log_peak) FILTER (WHERE NOT trains) AS n_eval"),
            expr("sum(log_peak) FILTER (WHERE trains) AS log_sum"),
        )
    )
    offer_stats = materialize(
        offers.select(*OFFER_KEY, "network_performance", "vcpu")
        .join(test_stats, OFFER_KEY, "left")
        .fillna(0, ["n_train", "n_eval", "log_sum"])
    )

    global_mean = offer_stats.selectExpr(
        "coalesce(try_divide(sum(log_sum), sum(n_train)), 0)"
    ).first()[0]
    log_estimate = coalesce(ln(claimed_gbps("network_performance")), lit(global_mean))
    for level in HIERARCHY_LEVELS:
        level_window = Window.partitionBy(*level)
        log_sum = F.sum("log_sum").over(level_window)
        n_tests = F.sum("n_train").over(level_window)
        log_estimate = (log_sum + log_estimate * PRIOR_WEIGHT) / (
            n_tests + PRIOR_WEIGHT
        )
    return offer_stats.select(
        col("instancetype").alias("instance_type"),
        "region_code",
        "n_train",
        "n_eval",
        exp(log_estimate).alias("predicted_gbps"),
    )
