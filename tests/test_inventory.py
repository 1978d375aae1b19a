"""Tests for inventory page flattening, instance version history and volume lineage."""

from fleetlens.plans.inventory import jobs
from tests.builders import march_time, make_listing
from tests.compare import assert_same_rows, read_input_records, records, tuples
from tests.plain_python import flatten_instance, parse_json_object, get_json_value


def test_flatten_inventory_matches_python_reference(
    spark, data_dir, warehouse, output_dir
):
    pages = read_input_records(data_dir, "inventory_responses")
    latest_by_instance, malformed_pages = {}, []
    for page in sorted(
        pages, key=lambda page: (page["fetched_at"], page["response_id"])
    ):
        reservations = get_json_value(
            parse_json_object(page["response_json"]), "Reservations", kind=list
        )
        if reservations is None:
            malformed_pages.append((page["response_id"], page["response_json"]))
        for reservation in reservations or []:
            for instance in get_json_value(reservation, "Instances", kind=list) or []:
                latest_by_instance[get_json_value(instance, "InstanceId")] = (
                    instance,
                    page["account_id"],
                )
    expected = [
        flatten_instance(instance, account_id)
        for instance_id, (instance, account_id) in latest_by_instance.items()
        if instance_id is not None
        and get_json_value(instance, "State", "Name") == "running"
    ]
    assert_same_rows(
        records(jobs.flatten_inventory(spark, data_dir, output_dir)), expected
    )
    quarantined_df = warehouse.table("quarantined_responses").read()
    assert tuples(quarantined_df, "response_id", "response_json") == sorted(
        malformed_pages
    )


def test_reverting_to_previous_value_starts_new_version(spark, data):
    types_by_day = {11: "small", 14: "small", 15: "big", 16: "small"}
    rows = [
        make_listing("a", march_time(day), instance_type=name)
        for day, name in types_by_day.items()
    ]
    history_df = jobs.instance_history(spark, data.add(instance_listings=rows * 2))
    assert tuples(
        history_df, "version_no", "valid_from", "valid_to", "last_seen", "n_listings"
    ) == [
        (1, march_time(11), march_time(15), march_time(14), 2),
        (2, march_time(15), march_time(16), march_time(15), 1),
        (3, march_time(16), None, march_time(16), 1),
    ]


def test_volume_lineage_follows_long_replacement_chain(spark, data):
    instance_ids = [f"i-{n * 37 % 200:03d}" for n in range(200)]
    connected_rows = [
        make_listing(instance_id, march_time(11), volumes=[f"v{n}", f"v{n + 1}"])
        for n, instance_id in enumerate(instance_ids)
    ]
    isolated_rows = [
        make_listing(instance_id, march_time(11), volumes=[None])
        for instance_id in ("x", "y")
    ]
    lineage_df = jobs.volume_lineage(
        spark, data.add(instance_listings=connected_rows + isolated_rows)
    )
    assert tuples(lineage_df, "lineage_id", "n_machines", "n_volumes") == [
        *[("i-000", 200, 201)] * 200,
        ("x", 1, 0),
        ("y", 1, 0),
    ]


def test_required_tags_are_configurable(spark, data):
    tags_by_instance = {
        "a": [("owner", "x")],
        "b": [("OWNER", "x")],
        "c": [("owner", " "), ("cost", "1")],
    }
    data.add(
        instance_listings=[
            make_listing(instance_id, march_time(11), tags)
            for instance_id, tags in tags_by_instance.items()
        ]
    )
    assert tuples(jobs.tag_coverage(spark, data.path, "owner, cost")) == [
        ("1", "cost", 3, 1, 0, 2),
        ("1", "owner", 3, 1, 1, 1),
    ]
