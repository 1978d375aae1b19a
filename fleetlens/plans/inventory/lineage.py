"""Track workloads across machine replacements using shared volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr

from fleetlens.operators.components import connected_components
from fleetlens.sources.scratch import materialize


def volume_lineages(listings: DataFrame) -> DataFrame:
    """Return each machine's lineage: its connected component in the graph of shared volumes.

    Each machine is linked only to the minimum instance ID for each of its volumes. This connects
    all machines that share a volume with just one edge per attachment.
    """
    attachments = materialize(
        listings.select(
            "instance_id", explode("block_devices.ebs.volume_id").alias("volume_id")
        )
        .filter("volume_id IS NOT NULL")
        .distinct()
    )
    volumes = attachments.groupBy("volume_id").agg(
        F.min("instance_id").alias("least_holder")
    )
    edges = attachments.join(volumes, "volume_id").select("instance_id", "least_holder")
    components = connected_components(edges).toDF("instance_id", "root")

    # Attribute each volume to its minimum instance ID to avoid double-counting within a lineage.
    volume_counts = (
        volumes.groupBy("least_holder").count().toDF("instance_id", "n_owned")
    )
    machines = materialize(
        listings.groupBy("instance_id")
        .agg(F.min("launch_time").alias("launch_time"))
        .join(volume_counts, "instance_id", "left")
        .join(components, "instance_id", "left")
        .withColumn("lineage_id", coalesce("root", "instance_id"))
    )
    lineages = machines.groupBy("lineage_id").agg(
        count("*").alias("n_machines"),
        expr("coalesce(sum(n_owned), 0) AS n_volumes"),
        F.min("launch_time").alias("first_launch"),
    )
    return machines.join(lineages, "lineage_id").select(
        "instance_id", *lineages.columns
    )
