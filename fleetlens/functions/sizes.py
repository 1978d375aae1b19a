"""Parse numeric values from the price list's free-text size attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    translate,
    try_multiply,
    when,
)

from fleetlens.functions import ColumnOrName, to_column
from fleetlens.functions.numbers import decimal_number

NO_LOCAL_DISK = "EBS only"


def memory_gib(memory: ColumnOrName) -> Column:
    """Parse memory in GiB, e.g. '1,952 GiB' -> 1952.0 and 'NA' -> null."""
    return decimal_number(regexp_extract(_remove_commas(memory), r"^(.*?) GiB", 1))


def has_local_disk(storage: ColumnOrName) -> Column:
    """Check whether the machine type has local disks, returning false if `storage` is null."""
    return coalesce(to_column(storage) != NO_LOCAL_DISK, lit(False))


def local_disk_gb(storage: ColumnOrName) -> Column:
    """Parse total local storage in GB: '2 x 720 SSD' -> 1440, 'EBS only' -> 0, invalid -> null."""
    disk_count, disk_size = (
        regexp_extract(_remove_commas(storage), r"^(\d+) x (\d+)", group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return when(to_column(storage) == NO_LOCAL_DISK, 0).otherwise(
        try_multiply(disk_count, disk_size)
    )


def claimed_gbps(performance: ColumnOrName) -> Column:
    """'25 Gigabit' and 'Up to 25 Gigabit' give 25.0; words such as 'Moderate' give null."""
    return decimal_number(
        regexp_extract(performance, r"^(?:Up to )?(\S+) Gigabit\z", 1)
    )


def is_burst(performance: ColumnOrName) -> Column:
    """Check whether the advertised bandwidth is a burst limit ('Up to ...')."""
    return coalesce(to_column(performance).startswith("Up to"), lit(False))


def _remove_commas(text: ColumnOrName) -> Column:
    return translate(text, ",", "")
