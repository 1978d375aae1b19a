"""Best-fit bin packing of pieces into sequences, in bulk-synchronous passes.

Each pass range-sorts the pending pieces together with the gaps (free space) of open sequences by
descending size, then sweeps them in that order. Each gap is pushed onto a stack, and each piece
pops the top one: the smallest free gap it fits in. Pieces competing for the same gap get successive
gaps in rank order. Gap sizes are then updated, and unmatched pieces carry over to the next pass.

The stack is implicit. Its height at any row is derived from row counts per range and size, and each
piece matches the last gap pushed at its own height, so all ranges can be swept in parallel.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.llm.frames import unique_column_name
from fleetlens.sources.scratch import materialize

# Row kinds within a pass. Gaps sort before pieces of the same size, which allows exact fits.
_GAP, _WAITING, _PLACED = 0, 1, 2


def pack(pieces: DataFrame, capacity: int, length_column: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset`, filling each sequence contiguously from 0 up to `capacity`.

    Every row, including duplicates, is kept as a separate piece; ties go to earlier rows. Pieces
    whose length is null or outside [1, `capacity`] get nulls. Existing columns with the two output
    names are overwritten and all others are preserved. Each pass collects at most two counts per
    size plus one per range to the driver.
    """
    key_column, placement_column = (
        unique_column_name(pieces, name) for name in ("_piece", "_place")
    )
    pieces = materialize(pieces.withColumn(key_column, monotonically_increasing_id()))
    piece_sizes = pieces.select(
        col(key_column).alias("id"), col(length_column).cast("long").alias("size")
    )
    piece_sizes = piece_sizes.filter(col("size").between(1, capacity))

    # No two pieces over half the capacity fit together, so each opens a sequence with an even id.
    large_pieces = piece_sizes.filter(2 * col("size") > capacity)
    placed_dfs = [large_pieces.selectExpr("id", "2 * id AS sequence", "0L AS offset")]
    state_df = piece_sizes.filter(2 * col("size") <= capacity).withColumn(
        "kind", lit(_WAITING)
    )
    state_df = state_df.union(
        large_pieces.selectExpr("2 * id", f"{capacity} - size", str(_GAP))
    ).filter("size > 0")
    num_opened = 0
    while True:
        state_df, runs = _range_sort(state_df)
        if "sequence" in state_df.columns:
            placed_dfs.append(
                state_df.filter(col("kind") == _PLACED).select(
                    "id", "sequence", "offset"
                )
            )
        if not any(run.kind == _WAITING for run in runs):
            break
        new_sequences = range(
            num_opened, num_opened + _count_required_sequences(runs, capacity)
        )
        state_df = _update_gaps(
            _match_pieces_to_gaps(
                _compute_stack_heights(state_df, runs, new_sequences, capacity)
            ),
            capacity,
        )
        num_opened = new_sequences.stop

    placements = (
        reduce(DataFrame.union, placed_dfs)
        .select("id", struct("*"))
        .toDF(key_column, placement_column)
    )
    output_columns = {
        "sequence_id": col(placement_column)["sequence"],
        "offset": col(placement_column)["offset"],
    }
    return (
        pieces.join(placements, key_column, "left")
        .withColumns(output_columns)
        .drop(key_column, placement_column)
    )


def assemble_sequences(packed: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per `sequence_id` with its concatenated binary ids and piece `offsets`."""
    pieces = sort_array(collect_list(struct("offset", col(ids_column).alias("ids"))))
    concatenated_ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(
        concatenated_ids.alias(ids_column), pieces["offset"].alias("offsets")
    )


def _range_sort(state_df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return the rows with a `rank` in sweep order, and each range's runs of equal size and kind.

    The sort key includes the id so that a skewed size is spread across range partitions.
    """
    sort_keys = [desc("size"), "kind", "id"]
    ranked = materialize(
        state_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )
    runs = (
        ranked.filter(col("kind") != _PLACED)
        .groupBy("range", "size", "kind")
        .agg(F.min("rank").alias("first"), count("*").alias("rows"))
    )
    return ranked, sorted(runs.collect(), key=lambda run: run.first)


def _count_required_sequences(runs: Sequence[Row], capacity: int) -> int:
    """Return a lower bound, by volume or count, on new sequences for the largest pending pieces.

    Smaller pieces first try the gaps these leave. Very small pieces fit almost anywhere, so they
    are counted together to reduce the number of passes.
    """
    counts = np.zeros((2, capacity + 1), np.int64)
    sizes = np.arange(capacity + 1)
    for run in runs:
        counts[run.kind, run.size] += run.rows
    gap_counts = counts[_GAP]
    pending_counts = counts[_WAITING]
    max_piece_size = np.flatnonzero(pending_counts)[-1]
    num_required = 0
    for size in np.flatnonzero(
        pending_counts
        * (sizes > max_piece_size - max(max_piece_size / 3, capacity / 16))
    ):
        volume_bound = (pending_counts - gap_counts)[size:] @ sizes[size:] / capacity
        count_bound = (pending_counts[size:].sum() - gap_counts @ (sizes // size)) / (
            capacity // size
        )
        num_required = max(
            num_required, math.ceil(volume_bound), math.ceil(count_bound)
        )
    return num_required


def _compute_stack_heights(
    state_df: DataFrame, runs: Sequence[Row], new_sequences: range, capacity: int
) -> DataFrame:
    """Compute the stack heights at which each gap is pushed and each piece pops a gap.

    A gap that fits the largest piece several times is pushed once per `slot`. The `new_sequences`
    get odd ids and start at the bottom of the stack.
    """
    spark = state_df.sparkSession
    runs = [
        Row(
            range=-1,
            size=capacity,
            kind=_GAP,
            first=-len(new_sequences),
            rows=len(new_sequences),
        ),
        *runs,
    ]
    max_piece_size = max(run.size for run in runs if run.kind == _WAITING)
    num_pending = sum(run.rows for run in runs if run.kind == _WAITING)
    num_large_gaps = sum(
        run.rows for run in runs if run.kind == _GAP and run.size >= max_piece_size
    )
    # Cap the slots per gap: far more slots than pieces would only increase shuffle volume.
    max_slots = math.ceil(2 * num_pending / num_large_gaps)
    height, run_offsets = 0, []
    for run in runs:
        step = (
            min(max(run.size // max_piece_size, 1), max_slots)
            if run.kind == _GAP
            else -1
        )
        run_offsets.append(
            {**run.asDict(), "base": height + min(step, 0), "step": step}
        )
        height += step * run.rows

    run_offsets_df = spark.createDataFrame(pa.Table.from_pylist(run_offsets))
    new_gaps = spark.range(new_sequences.start, new_sequences.stop).selectExpr(
        "2 * id + 1", str(capacity), str(_GAP), "-1", f"id - {new_sequences.stop}"
    )
    return (
        state_df.select("id", "size", "kind", "range", "rank")
        .union(new_gaps)
        .join(broadcast(run_offsets_df), ["range", "size", "kind"])
        .withColumn("slot", explode(sequence(lit(0), F.abs("step") - 1)))
        .withColumn("height", expr("base + (rank - first) * step + slot"))
        .select("id", "size", "kind", "rank", "slot", "height")
    )


def _match_pieces_to_gaps(sweep_df: DataFrame) -> DataFrame:
    """Assign each piece the `sequence` of the preceding gap at the same stack height, if any.

    The stack crosses each height at most twice per size, which bounds the window partition size.
    """
    height_window = Window.partitionBy("height").orderBy("rank")
    gap_id = when(col("kind") == _GAP, col("id"))
    sequence_id = coalesce(gap_id, lag(gap_id).over(height_window))
    return sweep_df.withColumn("sequence", sequence_id).filter("slot = 0")


def _update_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to matched pieces and subtract their sizes from the gap."""
    is_gap = col("kind") == _GAP
    is_matched = col("sequence").isNotNull()
    running_window = Window.partitionBy(
        "sequence", when(~is_matched, col("id"))
    ).orderBy("rank")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    free_space = F.sum(when(is_gap, col("size")).otherwise(-col("size")))
    return matched_df.select(
        "id",
        when(is_gap, free_space.over(full_window)).otherwise(col("size")).alias("size"),
        when(is_gap, _GAP).when(is_matched, _PLACED).otherwise(_WAITING).alias("kind"),
        "sequence",
        (capacity - free_space.over(running_window) - col("size")).alias("offset"),
    ).filter("size > 0")
