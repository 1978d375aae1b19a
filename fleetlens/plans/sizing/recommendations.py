"""Instance type recommendations based on the output of `aggregate_machine_usage`.

Joining machines directly to candidate offers would fan out to one row per machine and type.
Instead, each machine joins to a single row and selects from its array of offers, `shelf`. The
array's size is bounded by the number of types in a region, regardless of fleet size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    get,
    least,
    sort_array,
    struct,
    transform,
)

from fleetlens.functions.machines import family_of
from fleetlens.functions.rates import BITS_PER_MEBIBIT
from fleetlens.functions.sizes import has_local_disk, memory_gib
from fleetlens.plans.metrics.archive import MACHINE_COLUMNS
from fleetlens.plans.prices.offers import with_price
from fleetlens.plans.thresholds import HOURS_PER_MONTH, SATURATED_CPU, UNDERUSED_CPU

CAPABILITY_COLUMNS = ["vcpu", "gib", "has_disk", "bandwidth"]


def group_sorted_offers(
    offers: DataFrame, keys: Sequence[str], *attributes: str
) -> DataFrame:
    """Collect each key's offers into the `shelf` array, sorted by price, then instance type."""
    offer = struct("price", "instancetype", *attributes)
    return offers.groupBy(*keys).agg(sort_array(collect_list(offer)).alias("shelf"))


def with_downsize_target(
    machines: DataFrame, offers: DataFrame, cpu_column: str, target_cpu: float
) -> DataFrame:
    """Add `target`, the cheapest same-family offer that keeps `cpu_column` below `target_cpu`.

    Rows with no such offer below their current price are dropped.
    """

    def is_candidate(offer: Column) -> Column:
        is_cheaper = offer["price"] < col("price")
        return (
            is_cheaper
            & (offer["vcpu"] > 0)
            & _has_cpu_capacity(offer, cpu_column, target_cpu)
        )

    underused = _with_family_offers(
        machines.filter(col(cpu_column) < target_cpu), offers
    )
    cheapest_offer = explode(F.slice(F.filter("shelf", is_candidate), 1, 1))
    return underused.withColumn("target", cheapest_offer).drop("shelf")


def recommend_downsizing(
    usage: DataFrame, offers: DataFrame, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """For underused machines, find the family's cheapest type that keeps peak CPU below target."""
    return with_downsize_target(usage, offers, "peak_cpu", target_cpu).selectExpr(
        *MACHINE_COLUMNS,
        "peak_cpu",
        "target.instancetype AS target_type",
        "peak_cpu * vcpu / target.vcpu AS projected_cpu",
        "price AS current_price",
        "target.price AS target_price",
        f"{HOURS_PER_MONTH} * (price - target.price) AS monthly_saving",
    )


def recommend_upsizing(
    usage: DataFrame, offers: DataFrame, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """For machines with saturated p95 CPU, find the family's cheapest sufficient type, if any."""
    candidates = F.filter(
        "shelf", lambda offer: _has_cpu_capacity(offer, "p95_cpu", target_cpu)
    )
    return (
        _with_family_offers(usage.filter(col("p95_cpu") >= SATURATED_CPU), offers)
        .withColumn("target", get(candidates, 0))
        .selectExpr(
            *MACHINE_COLUMNS,
            "p95_cpu",
            "target.instancetype AS target_type",
            "p95_cpu * vcpu / target.vcpu AS projected_cpu",
            f"{HOURS_PER_MONTH} * (target.price - price) AS monthly_extra",
        )
    )


def get_machine_requirements(usage: DataFrame) -> DataFrame:
    """Return each machine's resource requirements, treating null network and disk peaks as zero."""
    return usage.fillna(0.0, ["peak_mbps", "peak_iops"])


def with_capabilities(offers: DataFrame, bandwidths: DataFrame) -> DataFrame:
    """Add `gib`, `has_disk` and measured `bandwidth` (null if untested) to each offer."""
    size_columns = {
        "gib": memory_gib("memory"),
        "has_disk": has_local_disk("storage_text"),
    }
    return offers.withColumns(size_columns).join(bandwidths, "instancetype", "left")


def meets_requirements(offer: Column, target_cpu: float) -> Column:
    """Check whether an offer meets the machine's CPU, memory, bandwidth and disk requirements."""
    return (
        (least("vcpu", offer["vcpu"]) > 0)
        & _has_cpu_capacity(offer, "p95_cpu", target_cpu)
        & (offer["gib"] >= col("gib"))
        & (offer["bandwidth"] >= col("peak_mbps") * BITS_PER_MEBIBIT)
        & (offer["has_disk"] | (col("peak_iops") <= 0))
    )


def find_cheapest_fitting_type(
    usage: DataFrame,
    offers: DataFrame,
    bandwidths: DataFrame,
    target_cpu: float = UNDERUSED_CPU,
) -> DataFrame:
    """Find each machine's cheapest suitable type in any family; drop machines with no saving."""
    sized_offers = offers.withColumn("gib", memory_gib("memory"))
    offers_by_region = group_sorted_offers(
        with_capabilities(offers, bandwidths), ["region_code"], *CAPABILITY_COLUMNS
    )
    candidates = F.filter(
        "shelf",
        lambda offer: (offer["price"] < col("price"))
        & meets_requirements(offer, target_cpu),
    )
    return (
        with_price(get_machine_requirements(usage), sized_offers, "vcpu", "gib")
        .join(offers_by_region, "region_code")
        .withColumn("candidates", candidates)
        .withColumn("target", explode(F.slice("candidates", 1, 1)))
        .selectExpr(
            "instanceid",
            "region_code",
            "instancetype",
            "p95_cpu",
            "peak_mbps",
            "peak_iops",
            "target.instancetype AS target_type",
            "size(candidates) AS n_candidates",
            f"{HOURS_PER_MONTH} * (price - target.price) AS monthly_saving",
        )
    )


def recommend_by_memory(
    peaks: DataFrame,
    running_machines: DataFrame,
    offers: DataFrame,
    target_cpu: float,
    target_memory: float,
) -> DataFrame:
    """Recommend the region's cheapest type that keeps peak CPU and memory below their targets.

    Only machines with both peaks are included.
    """
    sized_offers = offers.withColumn("gib", memory_gib("memory")).filter(
        "vcpu > 0 AND gib > 0"
    )

    def is_candidate(offer: Column) -> Column:
        has_memory_capacity = col("peak_memory") * col("gib") < offer["gib"] * float(
            target_memory
        )
        return has_memory_capacity & _has_cpu_capacity(offer, "peak_cpu", target_cpu)

    def build_sort_key(offer: Column) -> Column:
        name = offer["instancetype"].alias("name")
        return struct(offer["price"].alias("price"), name != col("instancetype"), name)

    machines = running_machines.join(peaks, "instance_id").withColumn(
        "instancetype", col("instance_type")
    )
    return (
        with_price(machines, sized_offers, "vcpu", "gib")
        .join(
            group_sorted_offers(sized_offers, ["region_code"], "vcpu", "gib"),
            "region_code",
        )
        .withColumn(
            "target",
            array_min(transform(F.filter("shelf", is_candidate), build_sort_key)),
        )
        .selectExpr(
            "instance_id",
            "account_id",
            "region_code",
            "instance_type",
            "peak_cpu",
            "peak_memory",
            "peak_memory * gib / 100 AS used_gib",
            "target.name AS target_type",
            f"{HOURS_PER_MONTH} * (price - target.price) AS monthly_saving",
        )
    )


def _has_cpu_capacity(offer: Column, cpu_column: str, target_cpu: float) -> Column:
    return col(cpu_column) * col("vcpu") < offer["vcpu"] * float(target_cpu)


def _with_family_offers(machines: DataFrame, offers: DataFrame) -> DataFrame:
    join_keys = ["region_code", "family"]
    offers = offers.withColumn("family", family_of("instancetype"))
    priced_machines = with_price(machines, offers, "vcpu", "family").filter("vcpu > 0")
    return priced_machines.join(
        group_sorted_offers(offers, join_keys, "vcpu"), join_keys
    )
