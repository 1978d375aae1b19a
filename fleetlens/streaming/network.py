"""Aggregate throughput statistics from the stream of raw test output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, expr, transform

from fleetlens.functions.rates import gbps
from fleetlens.plans.network.uploads import parse_tests
from fleetlens.sources.warehouse import Warehouse
from fleetlens.streaming import runner


def maintain_network_statistics(warehouse: Warehouse, tests: DataFrame) -> DataFrame:
    """Update `network_statistics` per region and instance type, quarantining unreadable tests."""
    table = warehouse.table("network_statistics")
    quarantine = runner.get_streaming_table(warehouse, "unreadable_tests", "batch_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unreadable_df = batch_df.filter("NOT readable").select(*tests.columns)
        runner.append_batch(quarantine, unreadable_df, batch_id)
        table.merge(
            _merge_statistics(_compute_test_statistics(batch_df)),
            _merge_statistics,
            runner.get_batch_idempotency_key(batch_id),
        )

    parsed_df = parse_tests(tests).selectExpr(
        *tests.columns, "bps", "output IS NOT NULL AS readable"
    )
    runner.run_stream(parsed_df, table, write_batch)
    return table.read().drop("sum_gbps")


def _compute_test_statistics(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.withColumn("gbps", transform(array_compact("bps"), gbps))
        .filter("size(gbps) > 0")
        .selectExpr(
            "region_code",
            "instance_type",
            "1L AS n_tests",
            "bigint(size(gbps)) AS n_values",
            "array_min(gbps) AS min_gbps",
            "array_max(gbps) AS max_gbps",
            "aggregate(gbps, 0D, (total, value) -> total + value) AS sum_gbps",
        )
    )


def _merge_statistics(statistics: DataFrame) -> DataFrame:
    return (
        statistics.groupBy("region_code", "instance_type")
        .agg(
            F.sum("n_tests").alias("n_tests"),
            F.sum("n_values").alias("n_values"),
            F.min("min_gbps").alias("min_gbps"),
            F.max("max_gbps").alias("max_gbps"),
            F.sum("sum_gbps").alias("sum_gbps"),
        )
        .withColumn("avg_gbps", expr("sum_gbps / n_values"))
    )
