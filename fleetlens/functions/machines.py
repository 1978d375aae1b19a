"""Column expressions for machine regions, families, and serialized tags and volumes."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    get,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from fleetlens.functions import ColumnOrName

# Delimiter for serialized tags and volumes, and the characters not allowed in a tag.
SEPARATOR = " | "
INVALID_TAG_CHARS_PATTERN = r"[^a-zA-Z0-9\-_ *.]"


def region_of(zone: ColumnOrName) -> Column:
    """Extract the region from an availability zone, e.g. 'us-east-1b' -> 'us-east-1'."""
    return left(zone, length(zone) - 1)


def family_of(machine_type: ColumnOrName) -> Column:
    """Extract the family from a machine type, e.g. 'n5.large' -> 'n5'."""
    return substring_index(machine_type, ".", 1)


def tag_text(tags: ColumnOrName) -> Column:
    """Sanitize and serialize an array of (tag_key, tag_value) as 'key:value | key:value'."""

    def sanitize(text: Column) -> Column:
        sanitized = regexp_replace(
            translate(text, ",", " "), INVALID_TAG_CHARS_PATTERN, ""
        )
        return coalesce(sanitized, lit(""))

    def format_tag(tag: Column) -> Column:
        text = concat_ws(":", sanitize(tag["tag_key"]), sanitize(tag["tag_value"]))
        return when(tag.isNotNull(), text)

    return concat_ws(SEPARATOR, transform(tags, format_tag))


def volume_text(volume_ids: ColumnOrName) -> Column:
    """Serialize non-null volume IDs as 'vol-1 | vol-2'. A null array yields an empty string."""
    return concat_ws(SEPARATOR, volume_ids)


def parse_tags(text: ColumnOrName) -> Column:
    """Parse a tag string into distinct (tag_key, tag_value) structs; null if null or empty."""

    def parse_tag(entry: Column) -> Column:
        key_value = split(entry, ":", 2)
        value = coalesce(get(key_value, 1), lit(""))
        return struct(get(key_value, 0).alias("tag_key"), value.alias("tag_value"))

    entries = split(text, re.escape(SEPARATOR))
    return when(length(text) > 0, array_distinct(transform(entries, parse_tag)))


def tag_value(text: ColumnOrName, key: str) -> Column:
    """Return the first value for `key` in a tag string, or null if it is missing or empty."""
    key_prefix = re.escape(f"{key}:")
    separator = re.escape(SEPARATOR)
    other_tags = rf"(?:(?!{key_prefix})(?>.*?{separator}))*+"
    value = regexp_extract(
        text, rf"(?s)^{other_tags}{key_prefix}(.*?)(?:{separator}|\z)", 1
    )
    return nullif(value, lit(""))
