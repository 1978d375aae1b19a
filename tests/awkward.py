"""Small edge-case versions of all tables: ties, boundaries, nulls, duplicates and malformed text.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import math
from datetime import timedelta
from itertools import count, product
from random import Random

from fleetlens.sources.schemas import METRIC_UNITS, REGION_CODES
from tests import builders as make
from tests.builders import march_time

NAN, INF = math.nan, math.inf

# Instance type: (vcpu, memory, storage, network performance, hourly price).
INSTANCE_TYPES = {
    "m5.large": (2, "8 GiB", "EBS only", "Up to 10 Gigabit", 0.125),
    "m5.twin": (2, "8 GiB", "EBS only", "Moderate", 0.125),
    "m5.xlarge": (4, "16 GiB", "1 x 150 SSD", "10 Gigabit", 0.25),
    "m5.4xlarge": (16, "64 GiB", None, "12.5 Gigabit", 1.0),
    "é5.large": (4, "64 GiB", "2 x 1,900 SSD", "Up to 25 Gigabit", 0.1875),
    "x1.huge": (128, "1,952 GiB", "24 x 2000", None, 12.0),
    "bare": (None, "NA", "ebs only", "0 Gigabit", 0.5),
    "z0.none": (0, "0 GiB", "", "Up to", 0.0625),
}
LOCATIONS = [
    "US East (N. Virginia)",
    "EU (Ireland)",
    "US West (Oregon)",
    "Moon (Far Side)",
    None,
]
ZONES = ["us-east-1a", "us-east-1a", "us-east-1b", "eu-west-1a", "moon-1a", "x"]
ACCOUNTS = ["1", "1", "1", "007", "a/b=c%"]
INSTANCE_IDS = [f"i-{index}" for index in range(20)] + ["I-1", "i-1 ", "i-é", "i-😀"]
TAG_TEXTS = [
    "app:shop | env:prod",
    "app:shop | env:prod",
    "App:x | app:shop | app:other",
    "app: | app:late",
    "flag | flag: | a:b:c | a:b:c | ",
    "",
    None,
]
EDGE_CASE_READINGS = [
    "nan",
    "None",
    "",
    None,
    "inf",
    "1e999",
    "0x10",
    "1d",
    " 2.5 ",
    "+3",
    "-2",
    "1e-05",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables in random row order, adding duplicates where a table allows them."""
    rng = Random(seed)
    tables = {
        "metric_samples": _add_duplicates(_generate_samples(rng), rng),
        "metric_archive": _add_duplicates(_generate_archive(rng), rng),
        "instance_listings": _add_duplicates(_generate_listings(rng), rng),
        "inventory_responses": _generate_responses(),
        "price_list": _add_duplicates(_generate_prices(rng), rng),
        "region_names": [
            {"location_name": k, "region_code": v} for k, v in REGION_CODES.items()
        ],
        "price_lines": _generate_downloads(rng),
        "network_docs": _generate_network_docs(rng),
        "speed_tests": _generate_uploads(rng),
        "limit_checks": _add_duplicates(_generate_checks(rng), rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rows: list[dict], rng: Random) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 50


def _generate_samples(rng: Random) -> list[dict]:
    timestamps = [
        march_time(25, 22) + timedelta(minutes=10 * step) for step in range(40)
    ]
    timestamps += [
        march_time(26, second=-1e-6),
        march_time(28, 3),
        march_time(28, 4),
        march_time(28, 5, second=0.5),
        march_time(31),
    ]
    edge_cases = [
        {"unit": None},
        {"unit": "percent"},
        {"metric_namespace": "Other/Service"},
        {"metric_name": "cpuutilization"},
        *({"sample_value": value} for value in (None, NAN, INF, -INF, -1.0, 0.0)),
    ]
    rows = []
    for index, instance_id in enumerate([*INSTANCE_IDS[2:], "i-unlisted"]):
        metrics = list(METRIC_UNITS)[index % 7 == 6 : 3 + index % 5]
        values = [[5.0, 20.0, 59.5], [10.0, 60.0], [30.0, 90.0, 90.0, 95.0, 100.5]][
            index % 3
        ]
        for timestamp, metric in product(timestamps, metrics):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                delay = timedelta(
                    seconds=rng.choice([-0.5, 0, 30, 1800, 1801, 86400.5, 3e5])
                )
                row = make.sample(instance_id, timestamp, rng.choice(values), metric)
                overrides = rng.choice(edge_cases) if rng.random() < 0.1 else {}
                rows.append(row | {"received_at": timestamp + delay} | overrides)
    agent_metric = {
        "metric": "mem_used_percent",
        "metric_namespace": "Custom/Agent",
        "unit": "Percent",
    }
    for index, instance_id in enumerate(INSTANCE_IDS):
        rows += [
            make.sample(instance_id, march_time(27), v, **agent_metric)
            for v in (index * 37 % 120, NAN, -1.0)
        ]
    return rows


def _generate_cpu_value(profile: int, period: int, rng: Random) -> float:
    """Generate CPU utilization for the given workload profile and half-hour period."""
    is_daytime = 16 <= period % 48 < 36
    return [
        rng.choice([1, 2, 4.5]),
        rng.choice([40, 45]) if is_daytime else rng.choice([3, 9.5]),
        rng.choice([10, 12, 14]) if rng.random() < 0.97 else rng.choice([35, 60, 99]),
        rng.choice([90, 90, 92.5, 97, 100, 89.5]),
        15,
        (50 if is_daytime else 20) + rng.randint(0, 5),
    ][profile % 6]


def _generate_archive(rng: Random) -> list[dict]:
    rows = []
    for (index, instance_id), run_day in product(
        enumerate(INSTANCE_IDS), (16, 19, 22, 25)
    ):
        varies_by_run = index % 4 == 3
        is_busy = index % 6 != 0
        variant = index + run_day * varies_by_run
        attributes = {
            "accountid": None if variant % 13 == 12 else ACCOUNTS[variant % 5],
            "az": ZONES[variant // 2 % 6],
            "instancetype": [*INSTANCE_TYPES, "t9.unknown"][
                [3, 2, 3, 0, 2, 1, 4, 6, 7, 8, 5][variant % 11]
            ],
            "instancetags": TAG_TEXTS[variant % 7 if index > 11 else 0],
            "ebsbacked": rng.choice(["True", "false", "TRUE", "yes"]),
        }
        for period in range((run_day - 5) * 48, run_day * 48, 1 if index < 20 else 37):
            readings = {
                "cpuutilization": _generate_cpu_value(index, period, rng),
                "networkin": rng.choice([0, 6e4, 6e7 * is_busy]),
                "diskreadops": rng.choice([0, 600 * (index % 5 == 1)]),
                "cpucreditbalance": rng.choice([0, 0.5, 1, 80]) if index % 3 else "nan",
                "cpusurpluscreditbalance": rng.choice([None, 0, 2]),
            }
            if rng.random() < 0.1:
                readings[rng.choice(list(readings))] = rng.choice(EDGE_CASE_READINGS)
            if rng.random() < 0.95:
                timestamp = march_time(0, minute=30 * period)
                rows.append(
                    make.make_archive_row(
                        instance_id, timestamp, None, run_day, **attributes, **readings
                    )
                )

    malformed_paths = [
        "",
        "metrics/Maximum/2025/13/01/us-east-1-[2025-03-20]-[2025-03-25].parquet",
        "metrics/Maximum/2025/03/28/us-east-1-[2025-02-29]-[2025-03-28].parquet",
        "metrics/Maximum/2025/03/28/us-east-1.parquet",
        make.make_run_path(28) + "\n",
    ]
    for path in [
        *malformed_paths,
        make.make_run_path(28, "Average"),
        make.make_run_path(28, "p99.9"),
    ]:
        rows.append(make.make_archive_row("i-4", march_time(22), 55, file_path=path))
    for text in [
        "2025-03-22",
        "2025-03-22 25:00:00+00:00",
        "2025-03-22 01:00:00+01:00",
        "NaT",
    ]:
        rows.append(make.make_archive_row("i-0", text, 50, instancelaunchtime=text))
    return [*rows, make.make_archive_row("i-blank", march_time(22), "nan")]


def _generate_listings(rng: Random) -> list[dict]:
    tag_lists = [
        [("app", "shop"), ("env", "prod"), ("team", " ")],
        [("APP", "x"), ("Env", None), ("Na,me", "w@eb-1 | ü\n*_.")],
        [None, (None, None), ("team", "\t"), ("Team", "b")],
        [],
    ]
    rows = []
    for index, instance_id in enumerate(INSTANCE_IDS):
        attributes = {"account_id": ACCOUNTS[index % 5], "az": ZONES[index % 6]}
        for day in range(11, 33 if index % 5 else 24):
            if rng.random() < 0.2:
                attributes["instance_type"] = rng.choice(list(INSTANCE_TYPES))
                attributes["state_name"] = rng.choice(
                    ["running"] * 5 + ["stopped", "terminated"]
                )
                attributes["root_device_type"] = rng.choice(
                    ["ebs", "instance-store", None]
                )
                attributes["tags"] = rng.choice(tag_lists)
                attributes["volumes"] = [None, f"vol-{rng.randrange(250)}"]
            row = make.make_listing(
                instance_id,
                march_time(day, minute=-rng.choice([0, 0, 7])),
                **attributes,
            )
            if index % 8 == 7:
                row |= {
                    "instance_tags": None,
                    "block_devices": rng.choice([None, [None], [{}]]),
                }
            if rng.random() < 0.8:
                rows.append(row | {"launch_time": march_time(1, second=day + 0.75)})
    return rows


def _generate_responses() -> list[dict]:
    def make_instance(instance_id, state="running", **overrides) -> dict:
        defaults = {
            "InstanceId": instance_id,
            "InstanceType": "m5.large",
            "LaunchTime": "2025-03-01T10:00:00.250Z",
            "Placement": {"AvailabilityZone": "us-east-1a"},
            "State": {"Name": state},
            "RootDeviceType": "ebs",
        }
        return defaults | overrides

    valid_json = json.dumps(
        {"Reservations": [{"Instances": [make_instance("i-lost")]}]}
    )
    tags = [
        {"Key": "Na,me", "Value": "wéb"},
        None,
        {"Key": 5},
        {"key": "a", "Value": "b"},
    ]
    devices = [
        {"Ebs": {"VolumeId": "v1"}},
        {},
        None,
        {"Ebs": 3},
        {"Ebs": {"VolumeId": "v2"}},
    ]
    bodies = [
        [
            make_instance("i-1"),
            make_instance("i-2"),
            make_instance("i-3", "stopped"),
            make_instance(None),
            make_instance(7),
        ],
        [
            make_instance("i-2", "stopped"),
            make_instance("i-3"),
            make_instance("i-3", InstanceType="last"),
            None,
        ],
        [
            make_instance(
                "i-4", Tags=tags, BlockDeviceMappings=devices, LaunchTime="yesterday"
            )
        ],
        [
            make_instance(
                "i-5", InstanceType=5, Placement="a", Tags={}, RootDeviceType=None
            )
        ],
        [
            make_instance("i-6", LaunchTime="2025-03-01T12:00:00+02:00"),
            make_instance("i-7", "Running"),
        ],
        [
            make_instance("i-8", LaunchTime="2025-02-30T00:00:00Z"),
            make_instance("i-9", State="running"),
        ],
        json.dumps(
            {"Reservations": [None, 1, {}, {"Instances": [make_instance("i-é")]}]},
            indent=2,
        ),
        *(
            None,
            "",
            valid_json[:-1],
            valid_json + " x",
            valid_json + valid_json,
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ),
        *(
            '{"Error": {"Code": "Busy"}}',
            '{"Reservations": {}}',
            '{"Reservations": []}',
        ),
    ]
    older_response = make.make_inventory_response(
        99, [make_instance("i-1", "stopped"), make_instance("i-old")], march_time(30)
    )
    return [
        older_response,
        *(
            make.make_inventory_response(response_id, body)
            for response_id, body in enumerate(bodies)
        ),
    ]


def _generate_prices(rng: Random) -> list[dict]:
    rate_codes = (f"R{index}" for index in count())
    rows = []
    for (instance_type, (vcpu, memory, storage, network, price)), location in product(
        INSTANCE_TYPES.items(), LOCATIONS
    ):
        price *= rng.choice([1, 1, 0.5, 1.5]) if location != LOCATIONS[0] else 1
        attributes = {
            "location_name": location,
            "vcpu": vcpu,
            "memory": memory,
            "storage_text": storage,
            "network_performance": network,
        }
        rows.append(
            make.make_rate(next(rate_codes), instance_type, price, **attributes)
        )
        edge_cases = [
            {"priceperunit": value}
            for value in (0.0, None, NAN, INF, -1.0, price, 2 * price)
        ]
        edge_cases += [
            {"operating_system": "linux"},
            {"tenancy": None},
            {"instance_type": None},
        ]
        for overrides in rng.sample(edge_cases, 2):
            rows.append(
                make.make_rate(next(rate_codes), instance_type, price / 4, **attributes)
                | overrides
            )
        for term, unit, option in product(
            ("1yr", "3yr"), ("Hrs", "Quantity"), ("No", "All")
        ):
            fee = rng.choice([price / 2] * 4 + [price * 2, 0.0, None])
            terms = {"leasecontractlength": term, "purchaseoption": f"{option} Upfront"}
            rows.append(
                make.make_reserved_rate(
                    next(rate_codes),
                    instance_type,
                    fee,
                    unit=unit,
                    **attributes,
                    **terms,
                )
            )
    return rows


def _generate_downloads(rng: Random) -> list[dict]:
    values_by_column = {
        "RateCode": [f"R{11 * index}" for index in range(20)] + ["R1", "R2", "NEW", ""],
        "EffectiveDate": [
            "2024-10-01",
            "2024-11-01",
            "2025-01-01",
            "2025-02-30",
            "2025-1-1",
        ],
        "PricePerUnit": ["0.1250", "0.125", "2.5e-1", " 3 ", "0", "N/A", ""],
        "PriceDescription": [
            'say "hi"',
            "a,b|c",
            "two\n\nlines",
            '"',
            " é😀 ",
            "\n",
            "\\",
            "",
        ],
        "vCPU": ["2", "-4", "2.0", "99999999999", ""],
        "Instance Type": list(INSTANCE_TYPES),
        "Location": LOCATIONS[:2] + ["Mars"],
        "TermType": ["OnDemand"],
        "serviceCode": ["AmazonEC2"],
        "Tenancy": ["Shared"],
        "Operating System": ["Linux"],
        "Pre Installed S/W": ["NA"],
        "Sockets": ["1", "-2", ""],
    }
    rows = []
    for file_id in range(1, 6):
        header = rng.sample(
            list(values_by_column), len(values_by_column) - (file_id == 5)
        )
        header += [["VCPU", "", "File Id", "a.b`c"], ['Two\n"lines"'], []][file_id % 3]
        records = [
            [rng.choice(values_by_column.get(name, "xy")) for name in header]
            for _ in range(30)
        ]
        records[5:5] = [records[0][:-1], [], records[1] + [""], records[2]]
        rows += make.make_download(
            file_id, header, *records, tail='R1,"cut\noff' * (file_id % 2)
        )
    preamble_only = make.make_line_rows(7, make.to_csv_text(make.PREAMBLE))
    truncated_header = make.make_line_rows(
        8, make.to_csv_text(make.PREAMBLE) + 'SKU,"Rate'
    )
    return (
        rows
        + make.make_download(6, ["SKU", "Unused"])
        + preamble_only
        + truncated_header
    )


def _generate_network_docs(rng: Random) -> list[dict]:
    def make_interval(peak_bps: float) -> dict | None:
        def sample_throughput() -> float | None:
            return rng.choice(
                [peak_bps] * 8 + [peak_bps * 0.75, peak_bps / 2, 0.0, None, NAN, INF]
            )

        streams = [
            {
                "bits_per_second": sample_throughput(),
                "retransmits": rng.choice([None, 0, 2**31 - 1]),
            }
            for _ in range(rng.randrange(4))
        ]
        total = {
            "seconds": rng.choice([60.0, NAN]),
            "bits_per_second": sample_throughput(),
        }
        full_interval = {
            "streams": rng.choice([streams, streams + [None], None]),
            "sum": total,
        }
        return rng.choice([full_interval] * 12 + [None, {"streams": streams}])

    rows = []
    for doc_id in range(80):
        peak_bps, burst_length = rng.choice([1e9, 5e9, 9.5e9]), rng.choice([4, 57, 99])
        n_intervals = rng.choice([0, 1, 5, 6, 8, 59, 60, 60, 61])
        columns = {
            "region_code": rng.choice(
                ["us-east-1", "us-east-1", "eu-west-1", "moon-1"]
            ),
            "instancetype": rng.choice(list(INSTANCE_TYPES)[:5] + ["bare"]),
            "intervals": [
                make_interval(peak_bps if n < burst_length else peak_bps / 4)
                for n in range(n_intervals)
            ],
        }
        rows.append(
            make.make_network_doc(doc_id, None, rng.choice([12, 21, 23]), **columns)
        )
    null_intervals_doc = make.make_network_doc(
        101, None, instancetype="z0.none", intervals=[None] * 60
    )
    return [
        *rows,
        make.make_network_doc(100, None),
        null_intervals_doc | {"test_start": None},
    ]


def _generate_uploads(rng: Random) -> list[dict]:
    valid_json = make.make_network_test_output(1, 2.5, 0)
    edge_case_intervals = [
        None,
        {},
        {"sum": {"bits_per_second": "5"}},
        {"sum": {"bits_per_second": 7}},
    ]
    payloads = [
        valid_json,
        make.make_network_test_output(
            4, title="t", start={"z": 'é\n"😀', "a": [[1], [], {"b": None}]}
        ),
        make.make_network_test_output(3, error="refused"),
        make.make_network_test_output(3, error=None),
        make.make_network_test_output(error={"code": 1}, start="text", end=12),
        make.make_network_test_output(intervals=edge_case_intervals),
        make.make_network_test_output(intervals="none", error=False),
        make.make_network_test_output(),
        "\n " + json.dumps(json.loads(valid_json), indent=2) + "\n",
        "{}",
        *(
            None,
            "",
            " ",
            "null",
            "5",
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json + "}",
            valid_json + ",1",
            valid_json * 2,
        ),
    ]
    return [
        make.make_upload(
            test_id,
            payload,
            rng.choice(
                [
                    march_time(26),
                    march_time(26, 12),
                    march_time(27, second=-1),
                    march_time(27),
                ]
            ),
            account_id=rng.choice(ACCOUNTS),
            instance_type=rng.choice(list(INSTANCE_TYPES)),
        )
        for test_id, payload in enumerate(payloads * 4)
    ]


def _generate_checks(rng: Random) -> list[dict]:
    edge_case_resources = [
        None,
        [],
        ["-", "Short"],
        [None, "Compute", "No region", "10", "9", "Red"],
        ["-", 'Say "hi", é', " two\nlines ", "10", None, ""],
        *(
            make.limit(usage, quota)
            for usage, quota in [(5, 0), (5, "n/a"), ("9" * 16, 9), (-1, 9)]
        ),
    ]
    rows = []
    check_ids = ["svclim0001", "svclim0013", "svclim0014", "xsvclim0001"]
    for account, day, check_id in product(ACCOUNTS[2:], range(11, 31, 2), check_ids):
        resources = [
            make.limit(rng.choice([10, 79, 80, 99, 100, 120]), rng.choice([100, 125])),
            make.limit(day * 3 + rng.randrange(3), 90, "-", "Roles"),
            make.limit(day, 31, "eu-west-1"),
            make.limit(1, 3, "us-west-2"),
            rng.choice(edge_case_resources),
        ]
        status = rng.choice(["success"] * 5 + ["none", "processing", "abandoned"])
        columns = {
            "account_id": account,
            "check_id": check_id,
            "refresh_status": status,
        }
        row = make.make_check(
            march_time(day, day % 24), *rng.sample(resources, 4), **columns
        )
        rows.append(row | rng.choice([{}] * 8 + [{"flagged_resources": [None]}]))
    return [
        *rows,
        make.make_check(march_time(20), account_id="bare", flagged_resources=None),
    ]
