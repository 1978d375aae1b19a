"""Tests that the parallel CSV reader round-trips records written by Python's CSV writer."""

import csv
from random import Random

import pytest
from pyspark.sql.functions import coalesce, lit, transform

from fleetlens.sources.csv_records import read_lines, read_records
from fleetlens.sources.tables import read_table
from tests.builders import to_csv_text, make_line_rows
from tests.compare import tuples


def generate_random_records(rng: Random, n_records: int) -> list[list[str]]:
    """Generate random records whose fields include CSV special characters."""

    def generate_field() -> str:
        return "".join(rng.choices('",\n a|\\é', k=rng.randrange(5)))

    return [
        [generate_field() for _ in range(rng.randint(1, 4))] for _ in range(n_records)
    ]


def texts(df, *keys: str) -> list[tuple]:
    fields = transform("fields", lambda field: coalesce(field, lit("")))
    return tuples(df, *keys, fields)


@pytest.mark.parametrize("lines_per_block", [1, 7, 50_000])
def test_records_round_trip_across_block_boundaries(spark, data, lines_per_block):
    rng = Random(lines_per_block)
    records_by_file = {
        file_id: generate_random_records(rng, n)
        for file_id, n in enumerate([400, 30, 3, 2])
    }
    for file_id, records in records_by_file.items():
        quoting = csv.QUOTE_ALL if file_id % 2 else csv.QUOTE_MINIMAL
        csv_text = "".join(
            to_csv_text([row], quoting) + "\n" * rng.randrange(2) for row in records
        )
        lines = make_line_rows(file_id, csv_text)
        data.add(price_lines=rng.sample(lines, len(lines)))

    lines = read_table(spark, data.path, "price_lines")
    headers, records, _ = read_records(lines, 2, lines_per_block)
    assert texts(headers, "file_id") == [
        (file_id, records_by_file[file_id][2]) for file_id in range(3)
    ]
    assert texts(records, "file_id", "record_no") == [
        (file_id, record_no, record)
        for file_id, rows in records_by_file.items()
        for record_no, record in enumerate(rows[3:], 1)
    ]


@pytest.mark.parametrize("lines_per_block", [1, 3, 50_000])
def test_unescaped_quote_handling_matches_python_csv_reader(
    spark, data, lines_per_block
):
    # The files contain synthetic random text. The last line closes any open quoted field.
    expected = []
    for file_id in range(30):
        random_text = "".join(Random(file_id).choices('""",,\n\naab ', k=300))
        csv_text = f'Notice,2.5" SSD\n{random_text}x"\n'
        data.add(price_lines=make_line_rows(file_id, csv_text))
        reference_records = filter(None, csv.reader(csv_text.splitlines(keepends=True)))
        expected += [
            (file_id, n, record)
            for n, record in enumerate(reference_records, -1)
            if n > 0
        ]
    _, records, _ = read_records(
        read_table(spark, data.path, "price_lines"), 1, lines_per_block
    )
    assert texts(records, "file_id", "record_no") == expected


def test_truncated_record_is_returned_as_raw_lines(spark, data):
    # Both files are synthetic and end inside a quoted field.
    data.add(
        price_lines=make_line_rows(1, 'a,b\n1,2\n3,"never\n\nclosed')
        + make_line_rows(2, 'a,"b')
    )
    headers, records, headerless_lines = read_records(
        read_table(spark, data.path, "price_lines"), 0, 2
    )
    assert tuples(headers) == [(1, ["a", "b"])]
    assert tuples(headerless_lines) == [(2, 1, 'a,"b')]
    assert tuples(records, "line_no", "record_no", "text", "fields") == [
        (2, 1, "1,2", ["1", "2"]),
        (3, 2, '3,"never', None),
        (4, 2, "", None),
        (5, 2, "closed", None),
    ]


def test_reads_files_from_disk_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    large_file_records = generate_random_records(Random(3), 200)
    (tmp_path / "a [1] é.csv").write_bytes(to_csv_text(large_file_records).encode())
    (tmp_path / "b.csv").write_bytes(b'x,y\r\n\r\n1,"two\r\nlines"\r\n3,4')
    _, records, _ = read_records(
        read_lines(spark, str(tmp_path)), 0, lines_per_block=500
    )
    assert texts(records, "file_id", "record_no") == [
        *(
            (1, record_no, record)
            for record_no, record in enumerate(large_file_records[1:], 1)
        ),
        (2, 1, ["1", "two\r\nlines"]),
        (2, 2, ["3", "4"]),
    ]
