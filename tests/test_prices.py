"""Tests for price list ingestion, upserts, and the price model."""

import csv
import io
from datetime import date

import numpy as np
import pytest

from fleetlens.plans.prices import jobs
from tests.builders import InputDataDir, make_download, make_line_rows, make_rate
from tests.compare import (
    get_input_files,
    group_by_key,
    read_input_records,
    records,
    run_reference_sql,
    tuples,
)

RATE_HEADER = ["RateCode", "EffectiveDate", "PricePerUnit"]


@pytest.fixture
def two_downloads(data) -> str:
    """Create two files with different headers and one with no header. All errors are synthetic."""
    first_download = make_download(
        1,
        ["SKU", "Pre Installed S/W", "PricePerUnit", "Clock Speed"],
        ["a", "NA", "0.5", 'fast|"er"\nstill'],
        ["short"],
        [],
        ["b", "", "N/A", "2 GHz"],
        ["l", "o", "n", "g", ""],
        tail='c,"cut',
    )
    second_download = make_download(
        2, ["PricePerUnit", "sku", "SKU"], ["1e-2", "first", "second"]
    )
    return data.add(
        price_lines=first_download
        + second_download
        + make_line_rows(3, "Access denied")
    )


def test_ingest_maps_columns_by_header_and_keeps_all_columns(
    spark, two_downloads, output_dir
):
    for _ in range(2):
        jobs.ingest_price_list(spark, two_downloads, output_dir)
    select_clause = (
        "SELECT file_id, record_no, sku, `pre_installed_s/w`, priceperunit, clock_speed"
    )
    assert tuples(spark.sql(f"{select_clause} FROM fleet.prices")) == [
        (1, 1, "a", "NA", 0.5, 'fast|"er"\nstill'),
        (1, 3, "b", None, None, "2 GHz"),
        (2, 1, "first", None, 0.01, None),
    ]
    assert spark.read.parquet(f"{output_dir}/prices").count() == 3
    quarantined_df = spark.table("fleet.quarantined_price_records")
    assert tuples(quarantined_df, "record_no", "reason", "text") == [
        (None, "no_header", "Access denied"),
        (2, "too_short", "short"),
        (4, "too_long", "l,o,n,g,"),
        (5, "cut_off", 'c,"cut'),
    ]


def test_staged_csv_is_pipe_delimited_with_header_and_minimal_quoting(
    spark, two_downloads, output_dir
):
    jobs.ingest_price_list(spark, two_downloads, output_dir)
    staged_df = spark.table("fleet.temp_prices")
    text = "".join(file.read_text() for file in get_input_files(staged_df))
    assert text.startswith(
        "file_id|record_no|priceperunit|sku|pre_installed_s/w|clock_speed\n"
    )
    assert (
        '1|1|0.5|a|NA|"fast|""er""\nstill"\n' in text and "1|3|N/A|b||2 GHz\n" in text
    )
    assert tuples(staged_df, "clock_speed") == [
        (None,),
        ("2 GHz",),
        ('fast|"er"\nstill',),
    ]


def test_conversion_requires_only_staging_table(
    spark, two_downloads, output_dir, tmp_path
):
    jobs.ingest_price_list(spark, two_downloads, output_dir)
    missing_dir = str(tmp_path / "nowhere")
    assert tuples(
        jobs.convert_staged_prices(spark, missing_dir, output_dir, already_staged=True)
    ) == [
        ("clock_speed", "string", 3, 2, 2, 0, 2, 20),
        ("pre_installed_s/w", "string", 3, 1, 1, 0, 1, 2),
        ("priceperunit", "double", 3, 3, 2, 1, 2, None),
        ("sku", "string", 3, 3, 3, 0, 3, 7),
    ]


def test_source_columns_do_not_collide_with_metadata_columns(spark, data):
    column_names = ["", "_", "_file_id", "file_id", "location_name"]
    data.add(price_lines=make_download(1, column_names, [" ", "\\", '""', "#|", "\n"]))
    actual = tuples(
        jobs.convert_staged_prices(spark, data.path), "column_name", "total_length"
    )
    assert actual == list(zip(column_names, [1, 1, 2, 2, 1]))


def test_upsert_merges_schemas_across_downloads(spark, tmp_path, output_dir):
    for rate_code, column in [("a", "Clock Speed"), ("b", "GPU")]:
        lines = make_download(
            1, [*RATE_HEADER, column], [rate_code, "2025-01-01", "1", "2"]
        )
        input_dir = InputDataDir(tmp_path / rate_code).add(
            price_list=[], price_lines=lines
        )
        jobs.upsert_prices(spark, input_dir, output_dir)
    stored_rows = tuples(
        spark.table("fleet.current_prices"), "ratecode", "clock_speed", "gpu"
    )
    assert stored_rows == [("a", "2", None), ("b", None, "2")]


def test_prices_table_is_registered_only_after_write(
    spark, two_downloads, output_dir, settings, stop_at_write
):
    settings({"spark.fleetlens.database": "first_load"})
    with stop_at_write(3):
        jobs.ingest_price_list(spark, two_downloads, output_dir)
    assert spark.catalog.tableExists("first_load.temp_prices")
    assert not spark.catalog.tableExists("first_load.prices")


def test_parsed_records_match_python_csv_reader(spark, data_dir):
    expected = []
    lines_by_file = group_by_key(
        read_input_records(data_dir, "price_lines"), lambda line: line["file_id"]
    )
    for file_id, lines in lines_by_file.items():
        text = "\n".join(
            line["line_text"] for line in sorted(lines, key=lambda x: x["line_no"])
        )
        parsed_rows = []
        try:
            parsed_rows.extend(
                filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
            )
        except csv.Error as error:
            assert "unexpected end of data" in str(error)
        for record_no, fields in enumerate(parsed_rows[6:], 1):
            if len(fields) == len(parsed_rows[5]):
                record = dict(zip(parsed_rows[5], fields))
                values = (
                    record.get(name) or None
                    for name in ("RateCode", "PriceDescription")
                )
                expected.append((file_id, record_no, *values))
    prices_df = jobs.ingest_price_list(spark, data_dir)
    columns = ["file_id", "record_no", "ratecode", "pricedescription"]
    assert tuples(prices_df, *columns) == sorted(expected)


def test_late_arriving_price_does_not_overwrite_newer_price(
    spark, data, tmp_path, output_dir
):
    base_rates = [make_rate("a", "m5.large", 1.0), make_rate("b", "m5.large", 2.0)]
    newer_download = make_download(
        1, RATE_HEADER, ["a", "2025-03-01", "0.8"], ["c", "2025-03-01", "3"]
    )
    older_download = make_download(
        2, RATE_HEADER, ["a", "2025-01-01", "0.9"], ["b", "2025-01-01", "N/A"]
    )
    late_batch_dir = InputDataDir(tmp_path / "late").add(
        price_list=base_rates, price_lines=older_download
    )

    for input_dir in (
        data.add(price_list=base_rates, price_lines=newer_download),
        late_batch_dir,
        data.path,
    ):
        current_df = jobs.upsert_prices(spark, input_dir, output_dir)
        assert tuples(
            current_df, "ratecode", "priceperunit", "file_id", "change_kind"
        ) == [
            ("a", 0.8, 1, "repriced"),
            ("b", 2.0, None, "same_price"),
            ("c", 3.0, 1, "inserted"),
        ]
    assert set(base_rates[0]) <= set(spark.table("fleet.current_prices").columns)


def test_reverted_price_starts_new_version(spark, data):
    updates = [
        ["a", f"2025-0{month}-01", price] for month, price in enumerate("121", 1)
    ]
    data.add(
        price_list=[make_rate("a", None, 1.0)],
        price_lines=make_download(1, RATE_HEADER, *updates),
    )
    assert tuples(jobs.price_history(spark, data.path).drop("ratecode")) == [
        (date(2024, 10, 1), date(2025, 2, 1), 1.0, None, 2),
        (date(2025, 2, 1), date(2025, 3, 1), 2.0, 1.0, 1),
        (date(2025, 3, 1), None, 1.0, 2.0, 1),
    ]


def test_expected_prices_match_least_squares_fit_per_region(spark, data_dir):
    offers = run_reference_sql(data_dir, "list_offers")
    valid_offers = [
        offer
        for offer in offers
        if min(offer["vcpu"] or 0, offer["memory_gib"] or 0) > 0
    ]
    expected = {}
    for region, rows in group_by_key(
        valid_offers, lambda offer: offer["region_code"]
    ).items():
        design = np.array(
            [[1, *np.log([r["vcpu"], r["memory_gib"]]), r["has_disk"]] for r in rows]
        )
        fitted = design @ np.linalg.lstsq(design, np.log([r["price"] for r in rows]))[0]
        expected |= {
            (region, r["instance_type"]): np.exp(fit) for r, fit in zip(rows, fitted)
        }

    rows = records(jobs.price_model(spark, data_dir))
    assert len(rows) == len(expected)
    for row in rows:
        expected_price = expected[row["region_code"], row["instance_type"]]
        assert row["expected_price"] == pytest.approx(expected_price, rel=1e-9)
        assert row["price_ratio"] == pytest.approx(
            row["price"] / expected_price, rel=1e-9
        )
