"""Parse and flatten the nested JSON responses from the inventory API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from fleetlens.functions.clock import parse_iso_time
from fleetlens.functions.documents import json_string, with_json_object
from fleetlens.functions.machines import region_of, tag_text, volume_text
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.schemas import RESERVATIONS_SCHEMA
from fleetlens.sources.warehouse import Warehouse


def write_inventory_tables(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Write `quarantined_responses` and `running_machines`, then read back the latter."""
    warehouse.table("quarantined_responses").write(find_malformed_responses(responses))
    machines_table = warehouse.table("running_machines")
    machines_table.write(extract_running_instances(responses))
    return machines_table.read()


def find_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return responses that are not JSON objects with a `Reservations` array, adding a `reason`."""
    reason = expr("if(document IS NULL, 'unreadable', 'no_reservations') AS reason")
    malformed = _parse_reservations(responses, "array<variant>").filter(
        "reservations IS NULL"
    )
    return malformed.select(*responses.columns, reason)


def extract_running_instances(responses: DataFrame) -> DataFrame:
    """Return one flattened row per machine whose most recently fetched state is running."""

    def get_string_field(field_path: str) -> Column:
        return json_string(col(f"instance.{field_path}"))

    def parse_tag(tag: Column) -> Column:
        key = json_string(tag["Key"])
        value = json_string(tag["Value"])
        return when(
            tag.isNotNull(), struct(key.alias("tag_key"), value.alias("tag_value"))
        )

    instances = (
        _parse_reservations(responses, RESERVATIONS_SCHEMA)
        .select(
            "*", posexplode_outer("reservations").alias("reservation_no", "reservation")
        )
        .select(
            "*", posexplode("reservation.Instances").alias("instance_no", "instance")
        )
        .select(
            struct("fetched_at", "response_id", "reservation_no", "instance_no").alias(
                "recency"
            ),
            get_string_field("InstanceId").alias("instanceid"),
            col("account_id").alias("accountid"),
            get_string_field("State.Name").alias("state"),
            get_string_field("Placement.AvailabilityZone").alias("az"),
            get_string_field("InstanceType").alias("instancetype"),
            get_string_field("LaunchTime").alias("launch_time"),
            get_string_field("RootDeviceType").eqNullSafe("ebs").alias("ebsbacked"),
            transform("instance.Tags", parse_tag).alias("tags"),
            transform("instance.BlockDeviceMappings.Ebs.VolumeId", json_string).alias(
                "volumes"
            ),
        )
        .filter("instanceid IS NOT NULL")
    )
    latest_instances = first_per_key(instances, ["instanceid"], desc("recency"))
    return latest_instances.filter("state = 'running'").select(
        "instanceid",
        "accountid",
        "az",
        region_of("az").alias("region_code"),
        "instancetype",
        parse_iso_time("launch_time").alias("instancelaunchtime"),
        "ebsbacked",
        tag_text("tags").alias("instancetags"),
        volume_text("volumes").alias("volumeids"),
    )


def _parse_reservations(responses: DataFrame, schema: str) -> DataFrame:
    return with_json_object(responses, "response_json", "document").withColumn(
        "reservations", try_variant_get("document", "$.Reservations", schema)
    )
