"""Coverage checks of metric samples and collector runs against the running machine inventory."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, max_by

from fleetlens.functions.clock import DAY, MICROS_PER_SECOND, within
from fleetlens.functions.machines import region_of
from fleetlens.functions.run_paths import parse_run_path
from fleetlens.plans.inventory.listings import in_effect
from fleetlens.plans.metrics.archive import filter_by_statistic
from fleetlens.plans.metrics.samples import usable_samples
from fleetlens.sources.scratch import materialize


def reconcile(
    samples: DataFrame, listings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find machines that are listed as running or have samples in the time range, but not both."""
    reporting_machines = (
        usable_samples(samples)
        .filter(within("sampled_at", start, end))
        .groupBy("instance_id")
        .agg(F.max("sampled_at").alias("last_sample"))
    )
    is_listed_running = (col("state_name") == "running") & within(
        "listed_at", start, end
    )
    listed_machines = listings.groupBy("instance_id").agg(
        bool_or(is_listed_running).alias("listed"),
        max_by("account_id", "listed_at").alias("account_id"),
        max_by("instance_type", "listed_at").alias("instance_type"),
    )
    return (
        listed_machines.join(reporting_machines, "instance_id", "full")
        .filter("(listed IS TRUE) != (last_sample IS NOT NULL)")
        .selectExpr(
            "instance_id",
            "CASE WHEN listed THEN 'silent' WHEN listed IS NULL THEN 'never_listed'"
            " ELSE 'not_running' END AS finding",
            "account_id",
            "instance_type",
            "last_sample",
        )
    )


def run_coverage(archive: DataFrame, listings: DataFrame) -> DataFrame:
    """Count machines running at midnight and machines collected, by run date, account and region.

    Account and region come from the machine's listing, falling back to its archive rows.
    """
    machine_files = filter_by_statistic(archive, "Maximum").select(
        "instanceid", "accountid", "az", "file_path"
    )
    collected = (
        materialize(machine_files.distinct())
        .groupBy(
            col("instanceid").alias("instance_id"),
            parse_run_path("file_path")["run_date"].alias("run_date"),
        )
        .agg(F.max("accountid").alias("filed_account"), F.max("az").alias("filed_az"))
        .filter("run_date IS NOT NULL")
    )
    run_dates = collected.select("run_date").distinct()
    running = _running_at_midnight(listings).join(run_dates, "run_date", "semi")
    return (
        running.join(collected, ["instance_id", "run_date"], "full")
        .groupBy(
            "run_date",
            coalesce("account_id", "filed_account").alias("account_id"),
            region_of(coalesce("az", "filed_az")).alias("region_code"),
        )
        .agg(
            count("az").alias("n_running"),
            count("filed_az").alias("n_collected"),
            expr("count_if(filed_az IS NULL) AS n_missing"),
            expr("count_if(az IS NULL) AS n_unexpected"),
        )
    )


def _running_at_midnight(listings: DataFrame) -> DataFrame:
    """Return one row per machine and `run_date` with a valid running listing at 00:00 UTC."""
    micros_per_day = DAY * MICROS_PER_SECOND
    return (
        in_effect(listings, "account_id", "az", "state_name")
        .filter("state_name = 'running'")
        .withColumn(
            "day",
            expr(
                f"explode(sequence(span_start DIV {micros_per_day}, span_end DIV {micros_per_day}))"
            ),
        )
        .filter(
            f"day * {micros_per_day} >= span_start AND day * {micros_per_day} < span_end"
        )
        .selectExpr(
            "instance_id",
            "date_from_unix_date(int(day)) AS run_date",
            "account_id",
            "az",
        )
    )
