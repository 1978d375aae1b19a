"""Tests for network test ingestion, schema inference, throttling, and the bandwidth model."""

import json
import math
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from fleetlens.plans.network import jobs
from fleetlens.plans.network.uploads import RETAINED_FIELDS
from tests.builders import (
    march_time,
    make_network_doc,
    make_rate,
    make_network_test_output,
    make_upload,
)
from tests.compare import (
    get_input_files,
    group_by_key,
    read_input_records,
    percentile,
    get_physical_plan,
    records,
    run_reference_sql,
    tuples,
)
from tests.plain_python import parse_json_object, get_json_value, list_typed_paths


def test_landed_documents_preserve_source_values(spark, data_dir, output_dir):
    uploads = read_input_records(data_dir, "speed_tests")
    latest_uploads, malformed_ids = {}, []
    for upload in sorted(
        uploads, key=lambda upload: (upload["uploaded_at"], upload["test_id"])
    ):
        if parse_json_object(upload["output_json"]) is None:
            malformed_ids.append((upload["test_id"],))
        else:
            latest_uploads[
                upload["account_id"],
                upload["uploaded_at"].date(),
                upload["instance_type"],
            ] = upload

    rows = records(jobs.land_network_tests(spark, data_dir, output_dir))
    assert len(rows) == len(latest_uploads) == spark.table("fleet.network").count()
    assert tuples(spark.table("fleet.quarantined_tests"), "test_id") == sorted(
        malformed_ids
    )
    for row in rows:
        upload = latest_uploads[
            row["account_id"], row["upload_date"], row["instance_type"]
        ]
        output = parse_json_object(upload["output_json"])
        intervals = get_json_value(output, "intervals", kind=list)
        assert row["test_id"] == upload["test_id"] and "\n" not in row["doc"]
        assert row["n_intervals"] == (None if intervals is None else len(intervals))
        assert list(json.loads(row["doc"]).items()) == [
            *((name, output.get(name)) for name in ("start", "intervals", "end")),
            ("instanceType", upload["instance_type"]),
            ("region", upload["region_code"]),
        ]


def test_only_newer_upload_replaces_stored_document(spark, data, output_dir):
    # The malformed uploads are synthetic.
    batches = [
        [
            make_upload(1, make_network_test_output(1), march_time(26, 8)),
            make_upload(2, make_network_test_output(2), march_time(27)),
            make_upload(3, "{"),
        ],
        [
            make_upload(4, make_network_test_output(4), march_time(26, 9)),
            make_upload(5, "", march_time(26, 10)),
        ],
        [make_upload(6, make_network_test_output(6), march_time(26, 7))],
    ]
    for batch in batches:
        jobs.land_network_tests(spark, data.add(speed_tests=batch), output_dir)
    query = (
        "SELECT day(upload_date), intervals[0].sum.bits_per_second FROM fleet.network"
    )
    assert tuples(spark.sql(query)) == [(26, 4e9), (27, 2e9)]
    assert spark.table("fleet.quarantined_tests").count() == 2

    file, _ = get_input_files(spark.read.json(f"{output_dir}/network"))
    assert list(json.loads(file.read_text())) == [
        *RETAINED_FIELDS,
        "instanceType",
        "region",
    ]
    assert (
        len(list(Path(output_dir).rglob("part-*.json"))) == 3
    ), "only new winners are written"
    assert file.parts[-4:-1] == (
        "account_id=1",
        "upload_date=2025-03-26",
        "instance_type=m5.large",
    )
    assert file.read_text().count("\n") == 1 and " " not in file.read_text()


def test_inferred_schema_matches_python_reference(spark, data_dir):
    n_values, n_tests = Counter(), Counter()
    for upload in read_input_records(data_dir, "speed_tests"):
        fields = list_typed_paths(parse_json_object(upload["output_json"]))
        n_values.update(fields)
        n_tests.update(set(fields))
    expected = sorted((*field, n_values[field], n_tests[field]) for field in n_values)
    fields = jobs.infer_network_schema(spark, data_dir)
    assert tuples(fields) == expected and "Arrow" not in get_physical_plan(fields)


def test_duplicate_json_keys_keep_last_value(spark, data):
    # Both payloads are synthetic; the second is not valid JSON.
    data.add(
        speed_tests=[
            make_upload(1, '{"end": "a", "end": [1, true]}'),
            make_upload(2, '{"end": NaN}'),
        ]
    )
    assert tuples(
        jobs.infer_network_schema(spark, data.path), "field_path", "json_type"
    ) == [
        ("end", "array"),
        ("end[]", "boolean"),
        ("end[]", "number"),
    ]
    (landed_row,) = records(jobs.land_network_tests(spark, data.path))
    assert json.loads(landed_row["doc"])["end"] == [1, True]


def test_throttling_requires_drop_sustained_to_end_of_run(spark, data):
    runs = [
        [8, 10, 9, 2, 9, 3, 2, 1],
        [10, 10, 2, 2, 2, 10],
        [10, 9, 8, 7.5, 1, 0.5],
        [9, 1, 1, 1],
    ]
    data.add(
        network_docs=[
            make_network_doc(doc_id, gbps) for doc_id, gbps in enumerate(runs)
        ]
    )
    throttling_df = jobs.network_throttling(spark, data.path)
    assert tuples(throttling_df.drop("region_code", "instancetype")) == [
        (0, 10, True, 6, 2),
        (1, 10, False, None, 6),
        (2, 10, False, None, 6),
    ]


def evaluate_predictions(spark, data_dir: str) -> tuple[float, float]:
    """Return the holdout mean absolute log error of the model and a training-median baseline."""
    rows = records(jobs.bandwidth_model(spark, data_dir))
    predictions = {
        (row["instance_type"], row["region_code"]): row["predicted_gbps"]
        for row in rows
    }
    assert (
        len(rows) == len(predictions) == len(run_reference_sql(data_dir, "list_offers"))
    )
    assert all(0 < gbps < math.inf for gbps in predictions.values())

    train_set, eval_set = [], []
    intervals = [
        row
        for row in run_reference_sql(data_dir, "test_intervals")
        if (row["bps"] or 0) > 0
    ]
    for first, *rest in group_by_key(intervals, lambda row: row["doc_id"]).values():
        offer = first["instancetype"], first["region_code"]
        if offer in predictions and first["timesecs"] is not None:
            split = (
                train_set
                if first["timesecs"] < march_time(21).timestamp()
                else eval_set
            )
            split.append((offer, max(row["bps"] for row in [first, *rest]) / 1e9))
    for column, samples in [("n_train", train_set), ("n_eval", eval_set)]:
        counts = Counter({offer: row[column] for offer, row in zip(predictions, rows)})
        assert counts == Counter(offer for offer, _ in samples)

    median = percentile([peak for _, peak in train_set], 50)
    model_error = fmean(
        abs(math.log(predictions[offer] / peak)) for offer, peak in eval_set
    )
    return model_error, fmean(abs(math.log(median / peak)) for _, peak in eval_set)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bandwidth_model_beats_median_baseline_on_holdout(spark, data_root, scale):
    model_error, baseline_error = evaluate_predictions(spark, str(data_root / scale))
    assert model_error < 0.5 * baseline_error


def test_edge_case_offers_have_predictions_and_correct_counts(spark, data_dirs):
    assert math.isfinite(evaluate_predictions(spark, data_dirs["awkward"])[0])


def test_holdout_data_does_not_leak_into_predictions(spark, data):
    data.add(
        price_list=[
            make_rate("a", "m5.large", 1.0),
            make_rate("b", "untested.large", 1.0),
        ],
        network_docs=[make_network_doc(1, [4, 5], day=20)],
    )
    initial_predictions = tuples(
        jobs.bandwidth_model(spark, data.path), "predicted_gbps"
    )
    assert all(5 <= gbps < 5.5 for (gbps,) in initial_predictions)
    data.add(network_docs=[make_network_doc(2, [90], day=21)])
    assert (
        tuples(jobs.bandwidth_model(spark, data.path), "predicted_gbps")
        == initial_predictions
    )
