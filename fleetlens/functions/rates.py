"""Column expressions for disk IOPS and network throughput."""

from pyspark.sql import Column

from fleetlens.functions import ColumnOrName, to_column

# Each counter is assumed to cover one minute, regardless of its collection period.
COUNTER_SECONDS = 60
BITS_PER_MEBIBIT = 1_048_576
BITS_PER_GIGABIT = 1_000_000_000


def iops(
    reads: ColumnOrName, writes: ColumnOrName, seconds: int = COUNTER_SECONDS
) -> Column:
    """Return disk operations per second, or null if either count is null."""
    return to_column(reads) / seconds + to_column(writes) / seconds


def mbps(
    bytes_in: ColumnOrName, bytes_out: ColumnOrName, seconds: int = COUNTER_SECONDS
) -> Column:
    """Return inbound plus outbound mebibits per second, or null if either count is null."""

    def to_mbps(byte_count: ColumnOrName) -> Column:
        return to_column(byte_count) / seconds / 1024 / 1024 * 8

    return to_mbps(bytes_in) + to_mbps(bytes_out)


def gbps(bits_per_second: ColumnOrName) -> Column:
    """Convert bits per second to decimal gigabits per second."""
    return to_column(bits_per_second) / BITS_PER_GIGABIT
