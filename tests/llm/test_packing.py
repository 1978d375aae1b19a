"""Tests for parallel sequence packing, checked against sequential best-fit decreasing."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from fleetlens.llm.packing import assemble_sequences, pack
from tests.llm.corpus import make_df

SCHEMA = "name long, length long"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


RNG = random.Random(0)


@pytest.mark.parametrize(
    "lengths",
    [
        pytest.param(
            [RNG.randint(1, 128) for _ in range(2000)] + [37] * 1000, id="a common size"
        ),
        pytest.param([1] * 5000, id="all tiny"),
        pytest.param([64] * 9 + [65] * 3 + [128] * 2 + [63] * 3, id="around half"),
    ],
)
def test_packs_all_chunks_within_tolerance_of_sequential_best_fit(spark, lengths):
    packed_rows = pack(make_df(spark, list(enumerate(lengths)), SCHEMA), 128).collect()
    assert sorted((row.name, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_sequences(packed_rows, 128) <= 1.002 * best_fit_decreasing(
        lengths, 128
    )


def test_assigns_best_fit_bin_and_prefers_larger_chunk_on_conflict(spark):
    packed_rows = pack(
        make_df(spark, list(enumerate([55, 70, 80, 28, 27, 15])), SCHEMA), 100
    ).collect()
    sequence_by_length = {row.length: row.sequence_id for row in packed_rows}
    assert [sequence_by_length[n] for n in (15, 28, 27)] == [
        sequence_by_length[n] for n in (80, 70, 55)
    ]


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [(2, b"ab"), (2, b"ab"), (5, b"cdefg"), (None, b""), (0, b""), (11, b"")]
    chunks_df = make_df(spark, rows, "length long, ids binary")
    packed_df = pack(
        chunks_df.selectExpr("*", "7 AS _piece", "7 AS size", "7 AS offset"), 10
    )
    expected_placements = [(5, 0), (2, 5), (2, 7), (None, None), (0, None), (11, None)]
    actual = Counter(
        (row.length, row.offset, row["_piece"], row.size) for row in packed_df.collect()
    )
    assert actual == {(*placement, 7, 7): 1 for placement in expected_placements}
    (sequence,) = assemble_sequences(packed_df).collect()
    assert (sequence.ids, sequence.offsets) == (b"cdefgabab", [0, 5, 7])


def test_empty_input_produces_no_sequences(spark):
    assert pack(make_df(spark, [], SCHEMA), 10).collect() == []
