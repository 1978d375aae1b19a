"""Daily inventory listings: latest machine state, version history and tag coverage."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    struct,
    transform,
    translate,
    unix_micros,
    when,
)

from fleetlens.functions.clock import HOUR, MICROS_PER_SECOND
from fleetlens.functions.machines import region_of, tag_text
from fleetlens.operators.rows import first_per_key
from fleetlens.operators.sequences import number_streaks

MAX_LISTING_AGE_HOURS = 48


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each machine, regardless of state."""
    return first_per_key(listings, ["instance_id"], desc("listed_at"))


def running_machines(listings: DataFrame) -> DataFrame:
    """Filter the latest listings to running machines and add `region_code`."""
    running = latest_listings(listings).filter("state_name = 'running'")
    return running.withColumn("region_code", region_of("az"))


def in_effect(listings: DataFrame, *attribute_cols: str) -> DataFrame:
    """Select listing attributes with a validity interval [`span_start`, `span_end`).

    A listing is valid until it is superseded or expires. Both bounds are in epoch microseconds.
    """
    listed_at = unix_micros("listed_at")
    next_listed_at = lead(listed_at).over(
        Window.partitionBy("instance_id").orderBy("listed_at")
    )
    expires_at = listed_at + (MAX_LISTING_AGE_HOURS * HOUR * MICROS_PER_SECOND + 1)
    return (
        listings.select("instance_id", "listed_at", *attribute_cols)
        .distinct()
        .withColumns(
            {"span_start": listed_at, "span_end": least(next_listed_at, expires_at)}
        )
        .drop("listed_at")
    )


def versions(listings: DataFrame) -> DataFrame:
    """Collapse each machine's listings into SCD Type 2 versions of type, state, zone and tags."""
    tracked_cols = ["instance_type", "state_name", "az", "instancetags"]
    snapshots = (
        listings.withColumn("instancetags", tag_text("instance_tags"))
        .select("instance_id", "listed_at", *tracked_cols)
        .distinct()
    )
    state = struct(*tracked_cols)
    machine_keys = ["instance_id"]
    validity_cols = ["valid_from", "valid_to", "last_seen"]
    versioned = number_streaks(
        snapshots,
        machine_keys,
        "listed_at",
        lambda previous: state == previous(state),
        "version_no",
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*machine_keys).orderBy("version_no")
    )
    return (
        versioned.groupBy(*machine_keys, "version_no", *tracked_cols)
        .agg(
            F.min("listed_at").alias("valid_from"),
            F.max("listed_at").alias("last_seen"),
            count("*").cast("int").alias("n_listings"),
        )
        .withColumn("valid_to", next_valid_from)
        .select(
            *machine_keys, "version_no", *validity_cols, *tracked_cols, "n_listings"
        )
    )


def tag_coverage(listings: DataFrame, required_keys: Sequence[str]) -> DataFrame:
    """Count running machines per account with each required tag present, miscased or missing."""

    def ascii_lower(text: Column) -> Column:
        return translate(text, ascii_uppercase, ascii_lowercase)

    required_key = col("required_key")
    populated_keys = F.filter(
        "instance_tags", lambda tag: tag["tag_value"].rlike("[^ ]")
    )["tag_key"]
    finding = (
        when(array_contains("filled", required_key), "tagged")
        .when(
            array_contains(transform("filled", ascii_lower), ascii_lower(required_key)),
            "miscased",
        )
        .otherwise("missing")
    )
    return (
        running_machines(listings)
        .select("account_id", populated_keys.alias("filled"))
        .withColumn("required_key", explode(lit(sorted(set(required_keys)))))
        .withColumn("finding", finding)
        .groupBy("account_id", "required_key")
        .agg(
            count("*").alias("n_machines"),
            expr("count_if(finding = 'tagged') AS n_tagged"),
            expr("count_if(finding = 'miscased') AS n_miscased"),
            expr("count_if(finding = 'missing') AS n_missing"),
        )
    )
