"""Parse service limit readings from advisory check results and analyze usage trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    every,
    expr,
    get,
    lag,
    posexplode,
    regr_slope,
    struct,
    unix_micros,
)

from fleetlens.functions.clock import DAY, MICROS_PER_SECOND
from fleetlens.functions.numbers import safe_divide, parse_unsigned_int
from fleetlens.operators.rows import first_per_key

SERVICE_LIMIT_CHECKS = tuple(f"svclim{number:04d}" for number in range(1, 14))
IS_REFRESHED = "refresh_status IN ('success', 'none')"
IS_NEAR_LIMIT = "5 * usage_value >= 4 * limit_value"

# Column names for the elements of a flagged resource's metadata array, in order.
METADATA_COLUMNS = [
    "region_code",
    "service_name",
    "check_name",
    "limit_text",
    "usage_text",
    "status_text",
]
LIMIT_KEY = ["account_id", "region_code", "service_name", "check_name"]


def explode_flagged_resources(checks: DataFrame) -> DataFrame:
    """Return one row per flagged resource, with a 1-based `item_no` and its metadata as columns."""
    resources = checks.select(
        "account_id",
        "checked_at",
        "check_id",
        posexplode("flagged_resources.metadata").alias("item_no", "metadata"),
    )
    metadata_cols = {
        name: get("metadata", index) for index, name in enumerate(METADATA_COLUMNS)
    }
    return (
        resources.withColumns({"item_no": col("item_no") + 1, **metadata_cols})
        .replace("-", "global", "region_code")
        .drop("metadata")
    )


def limit_readings(
    checks: DataFrame, check_ids: Sequence[str] = SERVICE_LIMIT_CHECKS
) -> DataFrame:
    """Extract the `limit_value` and `usage_value` of each limit at each `checked_at`."""
    refreshed_checks = checks.filter(col("check_id").isin(*check_ids)).filter(
        IS_REFRESHED
    )
    parsed = explode_flagged_resources(refreshed_checks).select(
        *LIMIT_KEY,
        "checked_at",
        parse_unsigned_int("limit_text", "bigint", max_digits=15).alias("limit_value"),
        parse_unsigned_int("usage_text", "bigint", max_digits=15).alias("usage_value"),
    )
    return worst_per_run(parsed.dropna().filter("limit_value > 0"))


def worst_per_run(readings: DataFrame) -> DataFrame:
    """Deduplicate readings per limit and run, keeping the highest usage, then the lowest limit."""
    return first_per_key(
        readings, [*LIMIT_KEY, "checked_at"], desc("usage_value"), "limit_value"
    )


def find_high_usage_limits(readings: DataFrame) -> DataFrame:
    """Find limits whose latest utilization is at least 80%, and when that streak started."""
    latest_first_window = Window.partitionBy(*LIMIT_KEY).orderBy(desc("checked_at"))
    return (
        readings.withColumn(
            "in_streak", every(expr(IS_NEAR_LIMIT)).over(latest_first_window)
        )
        .filter("in_streak")
        .groupBy(*LIMIT_KEY)
        .agg(
            _latest_reading_agg(),
            F.min("checked_at").alias("tight_since"),
            count("*").alias("n_tight"),
        )
        .select(
            *LIMIT_KEY,
            "latest.*",
            expr("latest.limit_value - latest.usage_value AS headroom"),
            safe_divide("latest.usage_value", "latest.limit_value").alias("used_share"),
            "tight_since",
            col("n_tight").cast("int"),
        )
    )


def forecast_exhaustion(
    readings: DataFrame, min_daily_growth: float = 0.01
) -> DataFrame:
    """Forecast days to exhaustion for limits with growing usage, using linear regression."""
    epoch_days = unix_micros("checked_at") / (DAY * MICROS_PER_SECOND)
    headroom = expr("greatest(limit_value - usage_value, 0)")
    return (
        readings.groupBy(*LIMIT_KEY)
        .agg(
            count("*").cast("int").alias("n_readings"),
            _latest_reading_agg(),
            regr_slope("usage_value", epoch_days).alias("daily_growth"),
        )
        .filter((col("n_readings") >= 3) & (col("daily_growth") >= min_daily_growth))
        .select(*LIMIT_KEY, "n_readings", "latest.*", "daily_growth")
        .withColumn("days_left", safe_divide(headroom, "daily_growth"))
    )


def detect_level_changes(readings: DataFrame) -> DataFrame:
    """Return readings where a limit transitioned between 'ample', 'tight' and 'reached'."""
    level = expr(
        f"CASE WHEN usage_value >= limit_value THEN 'reached' WHEN {IS_NEAR_LIMIT} THEN 'tight'"
        " ELSE 'ample' END"
    )
    limit_window = Window.partitionBy(*LIMIT_KEY).orderBy("checked_at")
    return readings.select(
        *LIMIT_KEY,
        "checked_at",
        lag(level, default="ample").over(limit_window).alias("old_level"),
        level.alias("new_level"),
        "limit_value",
        "usage_value",
    ).filter("old_level != new_level")


def compute_free_capacity(readings: DataFrame, check_name: str) -> DataFrame:
    """Compute the remaining `capacity` per account and region from the check's latest reading."""
    check_readings = readings.filter(col("check_name") == check_name)
    return (
        first_per_key(check_readings, LIMIT_KEY, desc("checked_at"))
        .groupBy("account_id", "region_code")
        .agg(expr("min(limit_value - usage_value) AS capacity"))
    )


def _latest_reading_agg() -> Column:
    return F.max(struct("checked_at", "limit_value", "usage_value")).alias("latest")
