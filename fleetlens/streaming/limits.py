"""Derive service limit alerts from the stream of check results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fleetlens.functions.clock import utc_date
from fleetlens.operators.rows import first_per_key
from fleetlens.plans.limits.readings import (
    LIMIT_KEY,
    detect_level_changes,
    limit_readings,
    worst_per_run,
)
from fleetlens.sources.warehouse import Partitions, Warehouse
from fleetlens.streaming import runner


def maintain_limit_alerts(warehouse: Warehouse, checks: DataFrame) -> DataFrame:
    """Update `limit_readings` and record every level change in `limit_alerts`.

    A late check run can create or invalidate later alerts, so alerts are recomputed from the
    batch's earliest date. Each limit's starting level comes from its last alert before that date.
    """
    readings = runner.get_streaming_table(warehouse, "limit_readings", "check_date")
    alerts = runner.get_streaming_table(warehouse, "limit_alerts", "check_date")

    def add_check_date(df: DataFrame) -> DataFrame:
        return df.withColumn("check_date", utc_date("checked_at"))

    def recompute_alerts(start_date: date) -> tuple[DataFrame, Partitions]:
        is_affected = col("check_date") >= start_date
        readings_df = readings.read(runner.partitions_since(readings, start_date))
        earlier_alerts = alerts.read(schema=readings_df.schema).filter(~is_affected)
        last_alerts = first_per_key(earlier_alerts, LIMIT_KEY, desc("checked_at"))
        level_changes = add_check_date(
            detect_level_changes(readings_df.union(last_alerts))
        )
        return level_changes.filter(is_affected), runner.partitions_since(
            alerts, start_date
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        step_id = runner.get_batch_idempotency_key(batch_id)
        readings.merge(add_check_date(limit_readings(batch_df)), worst_per_run, step_id)
        start_date = (
            add_check_date(batch_df).agg(F.min("check_date")).first()[0] or date.max
        )
        alerts.update(lambda: recompute_alerts(start_date), step_id)

    runner.run_stream(checks, alerts, write_batch)
    return alerts.read().drop("check_date")
