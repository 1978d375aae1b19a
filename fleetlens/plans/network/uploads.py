"""Parse, validate and ingest raw throughput test output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    json_tuple,
    lit,
    parse_json,
    substr,
    to_json,
    transform,
    try_variant_get,
    variant_get,
    when,
)

from fleetlens.functions.clock import utc_date
from fleetlens.functions.documents import (
    is_json_container,
    json_number,
    with_json_object,
)
from fleetlens.operators.partitioning import repartition_fixed
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.layout import Layout
from fleetlens.sources.schemas import NETWORK_DOCUMENT_SCHEMA
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import StoredTable, Warehouse

DOCUMENT_KEY = ["account_id", "upload_date", "instance_type"]
RETAINED_FIELDS = ["start", "intervals", "end"]
_LANDED_FIELDS = [*RETAINED_FIELDS, "instanceType", "region"]
OUTCOMES = ["unreadable", "failed", "incomplete", "good"]


def parse_tests(tests: DataFrame) -> DataFrame:
    """Add the parsed `output` (null if unreadable) and `bps`, each interval's throughput or null."""
    intervals = try_variant_get(
        "output", "$.intervals", "array<struct<sum: struct<bits_per_second: variant>>>"
    )
    return with_json_object(tests, "output_json", "output").withColumn(
        "bps",
        transform(
            intervals, lambda interval: json_number(interval["sum"]["bits_per_second"])
        ),
    )


def unreadable_tests(tests: DataFrame) -> DataFrame:
    """Return the tests whose output is not a single valid JSON object."""
    return parse_tests(tests).filter("output IS NULL").select(*tests.columns)


def build_documents(tests: DataFrame) -> DataFrame:
    """Serialize each readable test's retained fields, type and region as compact JSON in `doc`."""

    def serialize_field(name: str) -> Column:
        # Use the extracted text for objects and arrays to preserve key order, as variants sort keys.
        # That text drops the quotes around strings, so scalars are serialized from the variant.
        value = try_variant_get("output", f"$.{name}", "variant")
        value_json = when(is_json_container(value), col(name)).otherwise(to_json(value))
        return concat(lit(f'"{name}":'), coalesce(value_json, lit("null")))

    labels_json = to_json(
        expr("struct(instance_type AS instanceType, region_code AS region)")
    )
    fields_json = concat_ws(
        ",", *map(serialize_field, RETAINED_FIELDS), substr(labels_json, lit(2))
    )
    return (
        parse_tests(tests)
        .filter("output IS NOT NULL")
        .select(
            "*", json_tuple("output_json", *RETAINED_FIELDS).alias(*RETAINED_FIELDS)
        )
        .select(
            "account_id",
            utc_date("uploaded_at").alias("upload_date"),
            "instance_type",
            "test_id",
            "region_code",
            array_size("bps").alias("n_intervals"),
            concat(lit("{"), fields_json).alias("doc"),
            "uploaded_at",
        )
    )


def network_table(warehouse: Warehouse) -> StoredTable:
    """Return the landed documents table: one JSON line per account, date and type partition."""
    schema = f"{NETWORK_DOCUMENT_SCHEMA}, account_id string, upload_date date, instance_type string"
    options = {"ignoreNullFields": "false"}
    layout = Layout(DOCUMENT_KEY, "json", options, schema, list_partitions=False)
    return warehouse.table("network", layout)


def land_documents(warehouse: Warehouse, tests: DataFrame) -> DataFrame:
    """Upsert the latest document per account, date and type into the JSON table `network`.

    Documents have no upload timestamp, so `network_uploads` tracks it, and only keys with a newer
    upload are written. Returns the documents from `tests` that are current after the upsert.
    """
    quarantine = warehouse.table("quarantined_tests", Layout(["upload_date"]))
    quarantine.merge(
        unreadable_tests(tests).withColumn("upload_date", utc_date("uploaded_at")),
        lambda df: df.dropDuplicates(["test_id"]),
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return first_per_key(df, DOCUMENT_KEY, desc("uploaded_at"), desc("test_id"))

    incoming = materialize(keep_latest(build_documents(tests)))
    keys = incoming.select(*DOCUMENT_KEY, "uploaded_at", "test_id")
    uploads = warehouse.table("network_uploads", Layout(["upload_date"]))
    partitions = uploads.partitions_of(keys)
    existing = uploads.read(partitions, keys.schema)
    upserts = incoming.join(
        keep_latest(keys.union(existing)).subtract(existing), keys.columns, "semi"
    )
    fields = [
        variant_get("json", f"$.{name}", "variant").alias(name)
        for name in _LANDED_FIELDS
    ]
    parsed = repartition_fixed(upserts, DOCUMENT_KEY).withColumn(
        "json", parse_json("doc")
    )
    network_table(warehouse).write(
        parsed.select(*fields, *DOCUMENT_KEY), replacing=None
    )
    uploads.merge(keys, keep_latest)
    return incoming.join(uploads.read(partitions), keys.columns, "semi").drop(
        "uploaded_at"
    )


def count_outcomes(tests: DataFrame) -> DataFrame:
    """Count unreadable, failed, incomplete and good tests per machine type."""
    outcome = expr("""
        CASE WHEN output IS NULL THEN 'unreadable'
             WHEN try_variant_get(output, '$.error', 'string') IS NOT NULL THEN 'failed'
             WHEN size(bps) > 0 AND forall(bps, value -> value IS NOT NULL) THEN 'good'
             ELSE 'incomplete' END
        """)
    return (
        parse_tests(tests)
        .withColumn("outcome", outcome)
        .groupBy("instance_type")
        .agg(
            count("*").alias("n_tests"),
            *(expr(f"count_if(outcome = '{name}') AS n_{name}") for name in OUTCOMES),
            expr("max(uploaded_at) FILTER (WHERE outcome = 'good') AS last_good_at"),
        )
    )
