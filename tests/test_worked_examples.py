"""Job tests with hand-computed expected results, covering boundary values, ties and nulls.

All instances, prices and tool outputs, including the malformed ones, are synthetic test data.
"""

from datetime import date

from pytest import approx

from fleetlens.plans.costs import jobs as costs
from fleetlens.plans.inventory import jobs as inventory
from fleetlens.plans.metrics import jobs as metrics
from fleetlens.plans.network import jobs as network
from fleetlens.plans.prices import jobs as prices
from fleetlens.plans.sizing import jobs as sizing
from fleetlens.plans.usage import jobs as usage
from fleetlens.streaming import jobs as streams
from tests import builders as make
from tests.builders import (
    make_archive_row,
    make_archive_series,
    march_time,
    make_listing,
    make_network_doc,
    make_rate,
    sample,
)
from tests.compare import tuples

CPU = "CPUUtilization"
EAST = "us-east-1"
WEST = "eu-west-1"
LARGE = "m5.large"
IRELAND = {"location_name": "EU (Ireland)"}
ONE_MBPS = 60 * 2**20 // 8
RATES_BY_SIZE = [
    make_rate(f"r{n}", f"m5.{n}", n / 8, vcpu=n, memory=f"{4 * n} GiB")
    for n in (2, 4, 8)
]


def march_date(day: int) -> date:
    return date(2025, 3, day)


def test_period_statistics(spark, data):
    values = [(0, 4), (0, 4), (0, -1), (59, 6), (60, 9), (130, float("nan"))]
    data.add(
        metric_samples=[
            sample("a", march_time(26, minute=m), value) for m, value in values
        ]
    )
    assert tuples(metrics.period_statistics(spark, data.path)) == [
        ("a", CPU, march_time(26), -1, 6, 3, 9, 3),
        ("a", CPU, march_time(26, 1), 9, 9, 9, 9, 1),
    ]


def test_reporting_gaps_exclude_intervals_of_exactly_one_hour(spark, data):
    gap_end = march_time(26, 2, second=0.5)
    values = [
        (march_time(26), 1),
        (march_time(26, 1), 2),
        (march_time(26, 1), 7),
        (march_time(26, 1, 30), None),
        (gap_end, 3),
    ]
    data.add(metric_samples=[sample("a", time, value) for time, value in values])
    assert tuples(metrics.reporting_gaps(spark, data.path)) == [
        ("a", march_time(26, 1), gap_end, 3600, 7, 3)
    ]


def test_dropped_period_audit_picks_first_most_missing_metric_on_tie(spark, data):
    rows = [(0, 10, CPU), (0, 1, "NetworkIn"), (1, 95, CPU), (2, 1, "NetworkIn")]
    rows += [(-1, 1, "DiskReadOps"), (120, 99, CPU)]
    data.add(
        metric_samples=[
            sample("a", march_time(26, hour), *rest) for hour, *rest in rows
        ]
    )
    data.add(metric_samples=[sample("whole", march_time(26), 5)])
    assert tuples(metrics.dropped_period_audit(spark, data.path)) == [
        ("a", 2, 3, 2, CPU, 10, 95)
    ]


def test_run_overlap_conflicts_compare_parsed_values(spark, data):
    versions = {
        "spelling": ["1", "1.0"],
        "nulls": ["nan", None],
        "returns": ["5", "None", "5"],
    }
    for name, values in versions.items():
        data.add(
            metric_archive=[
                make_archive_row(name, march_time(20), v, 21 + n)
                for n, v in enumerate(values)
            ]
        )
    data.add(
        metric_archive=[
            make_archive_row("typed", march_time(20), 1, n, instancetype=n)
            for n in (21, 22, 22)
        ]
    )
    assert tuples(metrics.run_overlap_conflicts(spark, data.path)) == [
        ("returns", march_time(20), 3, 5, 5, LARGE, LARGE),
        ("typed", march_time(20), 2, 1, 1, "21", "22"),
    ]


def test_lateness_is_rounded_down(spark, data):
    delays = [-0.5, 0, 1800.9, 1801, 86400, 86401]
    rows = [
        sample("a", march_time(26), None, received_at=march_time(26, second=delay))
        for delay in delays
    ]
    result_df = metrics.sample_lateness(spark, data.add(metric_samples=rows))
    assert tuples(result_df) == [(march_date(26), CPU, 6, 1, 3, 1, 1800, 86401, 86401)]


def test_samples_and_listings_are_reconciled_within_the_lookback(spark, data):
    listing_times = {
        "fine": march_time(26),
        "silent": march_time(30),
        "late": march_time(31),
    }
    sample_times = {
        "fine": march_time(30),
        "silent": march_time(31),
        "late": march_time(27),
        "ghost": march_time(26),
    }
    data.add(
        instance_listings=[make_listing(*item) for item in listing_times.items()],
        metric_samples=[sample(*item, 1) for item in sample_times.items()],
    )
    assert tuples(inventory.reconcile_inventory(spark, data.path)) == [
        ("ghost", "never_listed", None, None, march_time(26)),
        ("late", "not_running", "1", LARGE, march_time(27)),
        ("silent", "silent", "1", LARGE, None),
    ]


def test_collector_run_coverage_uses_listings_within_the_run_window(spark, data):
    listing_times = {
        "both": march_time(25),
        "missed": march_time(23),
        "stale": march_time(22),
    }
    data.add(
        instance_listings=[make_listing(*item) for item in listing_times.items()],
        metric_archive=[
            make_archive_row(name, march_time(21), 1)
            for name in ("both", "both", "stale", "unknown")
        ],
    )
    coverage_df = inventory.collector_run_coverage(spark, data.path)
    assert tuples(coverage_df) == [(march_date(25), "1", EAST, 2, 3, 1, 2)]


def test_price_schema_inference_picks_the_narrowest_type(spark, data):
    first_download = make.make_download(
        1, ["A b", "N", "n", "Blank"], ["1", "-7", "x", ""], ["short"]
    )
    second_download = make.make_download(
        2, ["Text", "a B"], ["é😀", "1" * 19], ["2", ""]
    )
    assert tuples(
        prices.infer_price_schema(
            spark, data.add(price_lines=first_download + second_download)
        )
    ) == [
        ("a_b", 2, 1, 2, 2, 2, 19, "double"),
        ("blank", 1, 4, 4, 0, 0, None, "string"),
        ("n", 1, 2, 2, 1, 1, 2, "bigint"),
        ("text", 1, 1, 1, 2, 1, 2, "string"),
    ]


def test_only_offers_that_differ_are_ambiguous(spark, data):
    conflicting_rates = [
        make_rate(code, LARGE, price)
        for code, price in zip("dcba", [0.0, 2.0, 2.0, None])
    ]
    data.add(
        price_list=[
            *conflicting_rates,
            *(make_rate(code, "same", None, vcpu=None) for code in "xy"),
        ]
    )
    result_df = prices.ambiguous_prices(spark, data.path)
    assert tuples(result_df) == [(LARGE, EAST, 3, list("abcd"), 0, 2, 2)]


def test_unmapped_locations_cover_price_list_and_downloads(spark, data):
    header = ["RateCode", "EffectiveDate", "PricePerUnit", "Location", "Instance Type"]
    offers = [("a", LARGE, "Moon"), ("b", None, "Mars"), ("c", LARGE, "EU (Paris)")]
    data.add(
        price_list=[
            make_rate(code, instance_type, 1.0, location_name=location)
            for code, instance_type, location in offers
        ],
        price_lines=make.make_download(
            1, header, *([c, "2025-01-01", 1, "Moon", LARGE] for c in "ad")
        ),
    )
    assert tuples(prices.unmapped_locations(spark, data.path)) == [("Moon", 2, 1)]


def test_machine_type_catalog_parses_text_specs_into_numbers(spark, data):
    missing_specs = {
        "vcpu": 0,
        "memory": "NA",
        "storage_text": None,
        "network_performance": None,
    }
    large_type_rate = make_rate(
        "a", "x1.big", 4.0, memory="2,000 GiB", storage_text="2 x 1,920 SSD"
    )
    data.add(
        price_list=[
            large_type_rate,
            make_rate("b", "odd", 1.0, **missing_specs),
            make_rate("c", "free", 0.0),
        ]
    )
    assert tuples(prices.machine_type_catalog(spark, data.path)) == [
        ("odd", EAST, "b", "odd", 0, None, None, None, False, 1, None, None),
        ("x1.big", EAST, "a", "x1", 2, 2000, 3840, 10, True, 4, 2, 0.002),
    ]


def test_upfront_fee_is_amortized_over_the_term(spark, data):
    partial_upfront = {
        "leasecontractlength": "3yr",
        "purchaseoption": "Partial Upfront",
    }
    rates = [
        make_rate("a", LARGE, 2.0),
        *(
            make.make_reserved_rate(code, LARGE, fee, **partial_upfront)
            for code, fee in zip("bc", [0.5, 0.7])
        ),
        make.make_reserved_rate(
            "d", LARGE, 26280.0, unit="Quantity", **partial_upfront
        ),
        *(
            make.make_reserved_rate(code, LARGE, fee)
            for code, fee in zip("ef", [1.0, None])
        ),
    ]
    result_df = prices.reservation_break_even(spark, data.add(price_list=rates))
    assert tuples(result_df) == [
        (LARGE, EAST, "3yr", "Partial Upfront", 2, 0.5, 26280, 1.5, 0.75)
    ]


def test_resized_machine_counts_once_in_subtotals(spark, data):
    rows = [
        *make_archive_series("a", march_time(21), [10, None]),
        make_archive_row("a", march_time(22), 40, instancetype="z"),
    ]
    data.add(metric_archive=rows * 2, price_list=[make_rate("a", LARGE, 3.0)])
    assert tuples(costs.fleet_cost_rollup(spark, data.path)) == [
        (0, None, None, None, 1, 1.5, 0.5, 3, 25),
        (1, "1", None, None, 1, 1.5, 0.5, 3, 25),
        (2, "1", EAST, None, 1, 1.5, 0.5, 3, 25),
        (3, "1", EAST, LARGE, 1, 1, 0, 3, 10),
        (3, "1", EAST, "z", 1, 0.5, 0.5, 0, 40),
    ]


def test_full_cost_is_attributed_to_each_tag(spark, data):
    tags = {"a": "k:v:w | k:v:w | bare", "b": "k:v:w", "c": "", "d": None}
    data.add(
        metric_archive=[
            make_archive_row(n, march_time(21), 1, instancetags=text)
            for n, text in tags.items()
        ]
    )
    assert tuples(
        costs.cost_by_tag(spark, data.add(price_list=[make_rate("a", LARGE, 4.0)]))
    ) == [
        (None, None, 2, 1, 4),
        ("bare", "", 1, 0.5, 2),
        ("k", "v:w", 2, 1, 4),
    ]


def test_each_daily_cost_change_has_one_cause(spark, data):
    active_days = {
        "ended": [20],
        "started": [21],
        "steady": [20, 21],
        "longer": [20, 21],
        "bigger": [20],
    }
    rows = [
        make_archive_row(name, march_time(day), 1, instancetype="m5.2")
        for name in active_days
        for day in active_days[name]
    ]
    rows += [make_archive_row("longer", march_time(21, 1), 1, instancetype="m5.2")]
    rows += [
        make_archive_row("bigger", march_time(21, n), 1, instancetype=t)
        for n, t in enumerate(["m5.8", "z"])
    ]
    data.add(metric_archive=rows, price_list=RATES_BY_SIZE)
    assert tuples(costs.daily_cost_changes(spark, data.path)) == [
        ("1", march_date(21), "ended", 1, 0.5, 0, 0.125, 0),
        ("1", march_date(21), "hours_changed", 1, 0.5, 1, 0.125, 0.25),
        ("1", march_date(21), "resized", 1, 0.5, 1, 0.125, 0.5),
        ("1", march_date(21), "started", 1, 0, 0.5, 0, 0.125),
        ("1", march_date(21), "steady", 1, 0.5, 0.5, 0.125, 0.125),
    ]


def test_price_change_impact_uses_latest_price_and_lowest_on_tie(spark, data):
    price_versions = [
        ("r2", "2025-01-01", 9),
        ("r2", "2025-02-01", 0.2),
        ("r2", "2025-02-01", 0.125),
    ]
    price_versions += [
        ("r4", "2024-10-01", 7),
        ("r4", "2025-01-01", 0),
        ("r8", "2025-01-01", 2),
    ]
    data.add(
        price_list=RATES_BY_SIZE,
        price_lines=make.make_download(
            1, ["RateCode", "EffectiveDate", "PricePerUnit"], *price_versions
        ),
        instance_listings=[
            make_listing(f"i{n}", march_time(30), instance_type=f"m5.{n}")
            for n in (2, 4, 8, 9)
        ],
    )
    assert tuples(costs.price_change_impact(spark, data.path)) == [
        ("1", 3, 1, 1, 1.75, 2.625)
    ]


def test_regional_price_gaps_prefer_current_region_on_tie(spark, data):
    ireland_rates = [
        make_rate("e2", "m5.2", 0.25, **IRELAND),
        make_rate("e4", "m5.4", 0.25, **IRELAND),
    ]
    listings = [
        make_listing(name, march_time(30), instance_type=f"m5.{n}")
        for name, n in zip("abc", "244")
    ]
    data.add(price_list=RATES_BY_SIZE + ireland_rates, instance_listings=listings)
    assert tuples(costs.regional_price_gaps(spark, data.path)) == [
        ("m5.2", EAST, 1, 0.25, EAST, 0.25, 0),
        ("m5.4", EAST, 2, 0.5, WEST, 0.25, 365),
    ]


def test_uploads_get_first_matching_outcome_and_latest_valid_is_reported(spark, data):
    payloads = [
        None,
        "[]",
        make.make_network_test_output(9, error="x"),
        make.make_network_test_output(),
    ]
    payloads += ['{"intervals": [{"sum": {"bits_per_second": "1"}}]}']
    payloads += [
        make.make_network_test_output(1, 3, error=None),
        make.make_network_test_output(5) + "}",
    ]
    data.add(
        speed_tests=[
            make.make_upload(n, payload, march_time(26, n))
            for n, payload in enumerate(payloads)
        ]
    )
    outcomes_df = network.speed_test_outcomes(spark, data.path)
    assert tuples(outcomes_df) == [(LARGE, 7, 3, 1, 2, 1, march_time(26, 5))]
    assert tuples(network.land_and_report_network(spark, data.path)) == [
        (1, 3, 2, 3, EAST, LARGE)
    ]


def test_flatten_preserves_null_intervals_and_their_time_offsets(spark, data):
    valid_interval = {
        "streams": [{}, {}],
        "sum": {"seconds": 60.0, "bits_per_second": 2e9, "retransmits": 4},
    }
    data.add(
        network_docs=[
            make_network_doc(1, [], intervals=[None, valid_interval]),
            make_network_doc(2, []),
        ]
    )
    assert tuples(network.flatten_network_intervals(spark, data.path)) == [
        (1, 1, EAST, LARGE, 2, march_time(12), None, None, None, 0),
        (1, 2, EAST, LARGE, 2, march_time(12, minute=1), 60, 2, 4, 2),
    ]


def test_network_headroom_falls_back_from_regional_to_instance_type_bandwidth(
    spark, data
):
    def make_doc_from_mbps(doc_id: int, *mbps: int, **columns) -> dict:
        return make_network_doc(
            doc_id, [value * 2**20 / 1e9 for value in mbps], **columns
        )

    overrides = {"a": {}, "b": {"az": "sa-east-1a"}, "c": {"instancetype": "z"}}
    data.add(
        metric_archive=[
            make_archive_row(n, march_time(21), 1, networkin=ONE_MBPS, **cols)
            for n, cols in overrides.items()
        ],
        network_docs=[
            make_doc_from_mbps(1, 2, 4),
            make_doc_from_mbps(2, 8, 8, 8, region_code=WEST),
        ],
    )
    assert tuples(network.network_headroom(spark, data.path)) == [
        approx(("a", LARGE, EAST, 1, 2, "region", 0.5)),
        approx(("b", LARGE, "sa-east-1", 1, 8, "type", 0.125)),
        ("c", "z", EAST, 1, None, "untested", None),
    ]


def test_network_price_performance_breaks_ties_by_type_name(spark, data):
    gbps_by_type = {"a": [4, 9], "b": [1, 2, 3], "unpriced": [9]}
    data.add(
        network_docs=[
            make_network_doc(n, gbps_by_type[t], instancetype=t)
            for n, t in enumerate(gbps_by_type)
        ],
        price_list=[
            make_rate("1", "a", 2.0),
            make_rate("2", "b", 1.0, network_performance="High"),
        ],
    )
    assert tuples(network.network_price_performance(spark, data.path)) == [
        (EAST, "a", 4, 2, 10, 0.4, 2, 1),
        (EAST, "b", 2, 1, None, None, 2, 2),
    ]


def test_fairness_requires_two_streams_and_nonzero_traffic(spark, data):
    intervals = [
        {
            "streams": [
                {"bits_per_second": bps, "retransmits": 1} for bps in stream_rates
            ]
        }
        for stream_rates in ([1e9, 1e9, None], [3e9, 0], [0, 0], [9e9])
    ]
    data.add(network_docs=[make_network_doc(1, [], intervals=intervals)])
    balance_df = network.network_stream_balance(spark, data.path)
    assert tuples(balance_df) == [(EAST, LARGE, 2, 0.75, 0.5, 3, 5)]


def test_cheapest_fitting_type_meets_every_resource_requirement(spark, data):
    spec_overrides = {
        "cpu": {"vcpu": 1},
        "memory": {"memory": "7 GiB"},
        "disk": {"storage_text": None},
    }
    spec_overrides |= dict.fromkeys(["slow", "untested", "y", "z"], {})
    offers = [
        make_rate(n, n, 0.5, **{"storage_text": "1 x 8"} | specs)
        for n, specs in spec_overrides.items()
    ]
    gbps_by_type = dict.fromkeys(["cpu", "memory", "disk", "y", "z"], 1) | {
        "slow": 0.001
    }
    data.add(
        price_list=[make_rate("own", LARGE, 1.0), *offers],
        network_docs=[
            make_network_doc(n, [gbps_by_type[t]], instancetype=t)
            for n, t in enumerate(gbps_by_type)
        ],
        metric_archive=[
            make_archive_row(
                "a", march_time(21), 30, networkin=ONE_MBPS, diskreadops=60
            )
        ],
    )
    result_df = sizing.cheapest_fitting_type(spark, data.path)
    assert tuples(result_df) == [("a", EAST, LARGE, 30, 1, 1, "y", 2, 365)]


def test_sizing_by_measured_memory_can_downsize_or_upsize(spark, data):
    memory_metric = {
        "metric": "mem_used_percent",
        "metric_namespace": "Custom/Agent",
        "unit": "Percent",
    }
    peaks = {"a": (29, 39), "b": (30, 39), "c": (1, 80), "d": (120, 1), "e": (1, 101)}
    data.add(
        metric_samples=[
            sample(name, march_time(26), cpu) for name, (cpu, _) in peaks.items()
        ]
        + [
            sample(name, march_time(27), memory, **memory_metric)
            for name, (_, memory) in peaks.items()
        ],
        instance_listings=[
            make_listing(name, march_time(30), instance_type="m5.4") for name in peaks
        ],
        price_list=[
            *RATES_BY_SIZE,
            make_rate("twin", "a5.4", 0.5, vcpu=4, memory="16 GiB"),
        ],
    )
    assert [
        row[4:] for row in tuples(sizing.size_by_measured_memory(spark, data.path))
    ] == [
        (29, 39, 6.24, "m5.2", 182.5),
        (30, 39, 6.24, "m5.4", 0),
        (1, 80, 12.8, "m5.8", -365),
        (120, 1, 0.16, None, None),
    ]


def test_backtest_reports_overload_for_p95_sizing_but_not_peak_sizing(spark, data):
    training_rows = make_archive_series(
        "a", march_time(20), [10] * 19 + [20], run_day=22, instancetype="m5.8"
    )
    evaluation_rows = make_archive_series(
        "a", march_time(21, 23, 30), [99, 15, 25, 30, None], instancetype="m5.8"
    )
    data.add(
        metric_archive=training_rows + training_rows[-1:] + evaluation_rows,
        price_list=RATES_BY_SIZE,
    )
    assert tuples(sizing.backtest_downsizing(spark, data.path)) == [
        ("a", march_date(22), "m5.8", EAST, "p95", 10, "m5.2", 547.5, 3, 3, 2, 120),
        ("a", march_date(22), "m5.8", EAST, "peak", 20, "m5.4", 365, 3, 1, 0, 60),
    ]


def test_idle_machines_require_a_full_day_below_every_threshold(spark, data):
    rows = make_archive_series(
        "idle", march_time(21), [4.9] * 48, networkin=None, diskreadops=30
    )
    rows += make_archive_series("short", march_time(21), [1] * 47 + [None])
    rows += make_archive_series("cpu", march_time(21), [5] * 48)
    rows += make_archive_series("disk", march_time(21), [1] * 48, diskreadops=60)
    rows += make_archive_series(
        "network", march_time(21), [1] * 48, networkout=ONE_MBPS
    )
    result_df = sizing.idle_machines(
        spark, data.add(metric_archive=rows, price_list=[])
    )
    assert tuples(result_df) == [
        ("idle", "1", "us-east-1a", LARGE, "", 48, 4.9, 0.5, None, None)
    ]


def test_spikes_in_five_percent_of_readings_raise_peak_but_not_p95(spark, data):
    rows = make_archive_series(
        "spiky", march_time(21), [10] * 38
    ) + make_archive_series("blank", march_time(21), [None])
    rows += make_archive_series("spiky", march_time(22, 23, 30), [60, 60])
    rows += make_archive_series(
        "busy", march_time(21), [10] * 18 + [100] * 2, instancetype="z"
    )
    data.add(metric_archive=rows, price_list=[make_rate("a", LARGE, 1.0)])
    spiky_df = usage.spiky_machines(spark, data.path)
    assert tuples(spiky_df) == [
        ("spiky", LARGE, 40, 60, 10, 2, 2, march_time(22, 23, 30))
    ]
    assert tuples(sizing.cpu_threshold_sweep(spark, data.path)) == [
        (measure, threshold, *((1, 1, 730) if threshold > value else (0, 0, 0)))
        for measure, value in [("p95", 10), ("peak", 60)]
        for threshold in range(10, 101, 10)
    ]


def test_off_hours_schedule_requires_four_low_readings_per_hour(spark, data):
    cpu_by_day = {
        20: [1, 1, 1, 1, 1, 1],
        21: [9, 9, 1, 10, 1, None],
        22: [1, 1],
        23: [1, 1],
    }
    for day, values in cpu_by_day.items():
        data.add(metric_archive=make_archive_series("a", march_time(day, 3), values))
        data.add(
            metric_archive=make_archive_series("always quiet", march_time(day), [1, 1])
        )
    result_df = usage.off_hours_schedule(
        spark, data.add(price_list=[make_rate("a", LARGE, 2.0)])
    )
    assert tuples(result_df) == [("a", LARGE, [3], [3], 7, 14)]


def test_cpu_anomalies_require_deviation_above_twenty_points_and_six_mads(spark, data):
    cpu_by_instance = {
        "flat": [50] * 6 + [70, 29],
        "noisy": [45, 45, 45, 50, 50, 55, 80, 81],
        "few": [1] * 6 + [99, None],
    }
    times = [
        march_time(day, 9, minute) for day in (17, 18, 19, 20) for minute in (0, 30)
    ]
    data.add(
        metric_archive=[
            make_archive_row(n, *row)
            for n in cpu_by_instance
            for row in zip(times, cpu_by_instance[n])
        ]
    )
    assert tuples(usage.cpu_anomalies(spark, data.path)) == [
        ("flat", times[-1], 29, 50, 0, "low"),
        ("noisy", times[-1], 81, 50, 5, "high"),
    ]


def test_app_coincident_peak_sums_only_concurrent_usage(spark, data):
    cpu_by_tags = {
        "app:web": [100, 0],
        "x:y | app:web | app:db": [0, 50],
        "App:web": [9],
        "app:": [9],
    }
    for tags, values in cpu_by_tags.items():
        data.add(
            metric_archive=make_archive_series(
                tags, march_time(21), values, instancetags=tags
            )
        )
    result_df = usage.app_coincident_peak(
        spark, data.add(price_list=[make_rate("a", LARGE, 1.0)])
    )
    assert tuples(result_df) == [("1", "web", 2, 3, 2, 4)]


def test_resize_effects_compare_48_hours_before_and_after(spark, data):
    readings = [
        (march_time(17, 23), 99),
        (march_time(18), 10),
        (march_time(19), 20),
        (march_time(20), 99),
        (march_time(23), 99),
    ]
    data.add(
        instance_listings=[
            make_listing("a", march_time(20)),
            make_listing("a", march_time(21), instance_type="z"),
        ],
        metric_archive=[make_archive_row("a", *reading) for reading in readings],
    )
    result_df = usage.resize_effects(spark, data.path)
    assert tuples(result_df) == [
        ("a", march_time(21), march_time(20), LARGE, "z", 2, 0, 20, None, 20, None)
    ]


def test_null_reading_interrupts_sustained_peak_windows_and_saturation_episodes(
    spark, data
):
    values = [99, 99, 99, None, 30, 30, 90, 92, 94, 96, 30, 89]
    data.add(metric_archive=make_archive_series("a", march_time(21), values))
    assert tuples(usage.sustained_cpu_peak(spark, data.path)) == [
        ("a", 3, 30, march_time(21, 2), approx(491 / 6), 99)
    ]
    episodes_df = usage.cpu_saturation_episodes(spark, data.path)
    assert tuples(episodes_df) == [
        ("a", march_time(21, 3), march_time(21, 5), 4, 96, 93)
    ]


def test_sigma_clipping_iterates_to_remove_masked_outliers(spark, data):
    data.add(
        metric_archive=make_archive_series(
            "a", march_time(21), [10] * 19 + [8, 20, 100]
        )
    )
    assert tuples(usage.spike_free_peak(spark, data.path)) == [
        ("a", 22, 2, 2, 100, 10, 9.9)
    ]


def test_credit_exhaustion_episode_spans_null_balances(spark, data):
    rows = [(0, 10), (None, 99), (0.5, None), (1, 99), (0.9, 20)]
    for hour, (balance, cpu) in enumerate(rows):
        data.add(
            metric_archive=[
                make_archive_row(
                    "a", march_time(21, hour), cpu, cpucreditbalance=balance
                )
            ]
        )
    result_df = usage.credit_exhaustion(spark, data.path)
    assert tuples(result_df) == [("a", LARGE, 4, 0, 3, 2, march_time(21), 15, None)]


def test_late_samples_update_period_maxima_and_network_rates(spark, data, output_dir):
    first_batch = [
        sample("a", march_time(26, minute=m), ONE_MBPS, "NetworkIn") for m in (0, 30)
    ]
    byte_counts = {"NetworkIn": 2 * ONE_MBPS, "NetworkOut": 3 * ONE_MBPS}
    late_batch = [
        sample("a", march_time(26), count, metric)
        for metric, count in byte_counts.items()
    ]
    for batch in (first_batch, late_batch):
        maxima_df = streams.stream_period_maxima(
            spark, data.add(metric_samples=batch), output_dir
        )
        rates_df = streams.stream_network_rates(spark, data.path, output_dir)
    assert tuples(
        maxima_df, "period_time", "cpuutilization", "networkin", "networkout"
    ) == [
        (march_time(26), None, 2 * ONE_MBPS, 3 * ONE_MBPS),
        (march_time(26, minute=30), None, ONE_MBPS, None),
    ]
    assert tuples(rates_df) == [("a", march_time(26), 2 * ONE_MBPS, 3 * ONE_MBPS, 5)]


def test_late_limit_check_updates_alert_timestamp(spark, data, output_dir):
    for usage_by_day in [{11: 79, 15: 99, 17: 100, 19: 0}, {13: 80}]:
        data.add(
            limit_checks=[
                make.make_check(march_time(day), make.limit(n))
                for day, n in usage_by_day.items()
            ]
        )
        alerts_df = streams.stream_limit_alerts(spark, data.path, output_dir)
    assert [row[4:] for row in tuples(alerts_df)] == [
        (march_time(13), "ample", "tight", 100, 80),
        (march_time(17), "tight", "reached", 100, 100),
        (march_time(19), "reached", "ample", 100, 0),
    ]
