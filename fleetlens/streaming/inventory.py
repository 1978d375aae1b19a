"""Track the current state of each instance from the stream of listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by, struct

from fleetlens.functions.machines import tag_text, volume_text
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.warehouse import Warehouse
from fleetlens.streaming import runner


def maintain_current_inventory(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Upsert each instance's latest listing into `current_inventory`, deleting terminated ones.

    Deleted instances remain in the state store, so an older listing cannot reinsert them.
    """
    table = runner.get_streaming_table(warehouse, "current_inventory", "bucket")
    attributes = ["account_id", "az", "instance_type", "state_name"]
    listing = struct(*attributes, "instance_tags", "block_devices")
    instances = listings.groupBy("instance_id").agg(
        F.max("listed_at").alias("listed_at"),
        F.min("listed_at").alias("first_listed_at"),
        max_by(listing, "listed_at").alias("latest"),
    )
    flattened_df = instances.select(
        "instance_id",
        "listed_at",
        "first_listed_at",
        *(f"latest.{name}" for name in attributes),
        tag_text("latest.instance_tags").alias("instancetags"),
        volume_text("latest.block_devices.ebs.volume_id").alias("volumeids"),
        runner.machine_bucket(table).alias("bucket"),
    )

    def get_current_listings(df: DataFrame) -> DataFrame:
        keys = ["instance_id", "bucket"]
        latest_df = first_per_key(df, keys, desc("listed_at"), "first_listed_at")
        return latest_df.filter("state_name != 'terminated'")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.upsert_batch(table, batch_df, get_current_listings, batch_id)

    runner.run_stream(flattened_df, table, write_batch, "update")
    return table.read().drop("bucket")
