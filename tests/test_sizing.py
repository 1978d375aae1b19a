"""Tests for right-sizing recommendations and fleet-wide plans."""

from collections import Counter
from itertools import combinations, product
from operator import itemgetter
from random import Random

import pytest

from fleetlens.plans.costs.jobs import reservation_plan
from fleetlens.plans.sizing import jobs
from tests import builders as make
from tests.builders import (
    make_archive_row,
    make_archive_series,
    march_time,
    make_rate,
    make_reserved_rate,
)
from tests.compare import group_by_key, records, run_reference_sql, tuples

EAST = "us-east-1"
WEST = "eu-west-1"
IRELAND = {"location_name": "EU (Ireland)"}
RATES_BY_SIZE = [
    make_rate(f"r{vcpu}", f"m5.{vcpu}", vcpu / 8, vcpu=vcpu) for vcpu in (2, 4, 8)
]


def test_downsizing_ignores_readings_before_resize(spark, data):
    data.add(
        metric_archive=[
            make_archive_row("resized", march_time(20), 95, instancetype="m5.2"),
            make_archive_row("resized", march_time(21), 14, instancetype="m5.8"),
            make_archive_row("borderline", march_time(21), 15, instancetype="m5.8"),
            make_archive_row("fitting", march_time(21), 30, instancetype="m5.8"),
        ],
        price_list=[*RATES_BY_SIZE, make_rate("other", "c5.8", 0.01, vcpu=8)],
    )
    recommendations_df = jobs.downsize_recommendations(spark, data.path)
    assert tuples(
        recommendations_df,
        "instanceid",
        "target_type",
        "projected_cpu",
        "monthly_saving",
    ) == [
        ("borderline", "m5.4", 30, 365),
        ("resized", "m5.2", 56, 547.5),
    ]


def test_upsizing_returns_null_target_when_no_larger_type_exists(spark, data):
    rows = [
        make_archive_row(size, march_time(21), 90, instancetype=size)
        for size in ("m5.2", "m5.8")
    ]
    recommendations_df = jobs.upsize_recommendations(
        spark, data.add(metric_archive=rows, price_list=RATES_BY_SIZE)
    )
    assert tuples(recommendations_df, "instanceid", "target_type") == [
        ("m5.2", "m5.4"),
        ("m5.8", None),
    ]


def test_savings_count_each_priced_machine_once(spark, data):
    machines = {
        "idle": (1, "m5.8"),
        "underused": (14, "m5.8"),
        "unpriced": (1, "t9.none"),
    }
    for instance_id, (cpu, size) in machines.items():
        data.add(
            metric_archive=make_archive_series(
                instance_id, march_time(21), [cpu] * 48, instancetype=size
            )
        )
    data.add(
        price_list=RATES_BY_SIZE,
        network_docs=[make.make_network_doc(1, [5], instancetype="m5.2")],
    )
    assert tuples(jobs.savings_by_account(spark, data.path)) == [
        ("1", "downsize", 1, 547.5),
        ("1", "switch_off", 1, 730),
    ]


def test_reservation_plan_excludes_break_even_reservations(spark, data):
    period_counts = {"always": 10, "mostly": 4, "break-even": 3}
    for instance_id, count in period_counts.items():
        data.add(
            metric_archive=make_archive_series(instance_id, march_time(21), [5] * count)
        )
    data.add(
        price_list=[
            make_rate("a", "m5.large", 0.1),
            make_reserved_rate("b", "m5.large", 0.03),
        ]
    )
    plan_df = reservation_plan(spark, data.path).drop(
        "accountid", "region_code", "instancetype"
    )
    assert tuples(plan_df) == [pytest.approx((3, 2, 0.85, 0.45))]


def test_consolidation_respects_capacity_and_leaves_no_mergeable_hosts(spark, data_dir):
    machine_key = itemgetter("instanceid", "accountid", "region_code")
    expected = {
        machine_key(row): row["peak_cpu"] * row["vcpu"] / 100
        for row in run_reference_sql(data_dir, "priced_machines")
        if row["peak_cpu"] is not None
        and 0 <= row["peak_cpu"] < 60
        and (row["vcpu"] or 0) > 0
    }
    rows = tuples(jobs.consolidation_plan(spark, data_dir))
    assert len(rows) == len(expected) and {row[:3]: row[3] for row in rows} == expected
    for machines in group_by_key(rows, itemgetter(1, 2)).values():
        hosts = group_by_key(machines, itemgetter(4))
        loads = {
            host_id: sum(row[3] for row in host_rows)
            for host_id, host_rows in hosts.items()
        }
        assert sorted(hosts) == list(range(1, len(hosts) + 1))
        assert all(
            load <= 9.6 + 1e-6 or len(hosts[host_id]) == 1
            for host_id, load in loads.items()
        )
        assert all(a + b >= 9.6 - 1e-6 for a, b in combinations(loads.values(), 2))


def test_migration_allocates_remaining_quota_to_largest_saving(spark, data):
    cheaper_rates = [
        make_rate(f"e{n}", f"m5.{n}", n / 16, vcpu=n, **IRELAND) for n in (2, 8)
    ]
    data.add(
        metric_archive=[
            *make_archive_series("busy", march_time(21), [50] * 4, instancetype="m5.8"),
            *make_archive_series("idle", march_time(21), [5] * 4, instancetype="m5.8"),
            *make_archive_series(
                "unpriced", march_time(21), [5], instancetype="t9.none"
            ),
        ],
        price_list=[
            *RATES_BY_SIZE,
            *cheaper_rates,
            make_reserved_rate("yearly", "m5.2", 0.1875),
        ],
        network_docs=[
            make.make_network_doc(n, [5], instancetype=f"m5.{n}") for n in (2, 8)
        ],
        limit_checks=[make.make_check(march_time(20), make.limit(9, 10, "eu-west-1"))],
    )
    plan_df = jobs.fleet_migration_plan(spark, data.path)
    assert tuples(
        plan_df.drop("accountid", "region_code", "instancetype", "hours")
    ) == [
        ("busy", "eu-west-1", "m5.8", "move", 0, 2.0, 1.0),
        ("idle", "us-east-1", "m5.2", "resize", 1, 2.0, 0.375),
        ("unpriced", "us-east-1", "t9.none", "unpriced", None, None, None),
    ]


def test_migration_skips_regions_where_current_type_is_undersized(spark, data):
    data.add(
        metric_archive=[
            make_archive_row("fast", march_time(21), 10, networkin=4.2e9 * 60 / 8),
            make_archive_row("saturated", march_time(21), 95),
            make_archive_row("modest", march_time(21), 10),
        ],
        price_list=[
            make_rate("a", "m5.large", 2.0),
            make_rate("b", "m5.large", 1.0, **IRELAND),
        ],
        network_docs=[
            make.make_network_doc(1, [10, 10]),
            make.make_network_doc(2, [1], region_code=WEST),
        ],
        limit_checks=[make.make_check(march_time(20), make.limit(0, 10, WEST))],
    )
    plan = tuples(jobs.fleet_migration_plan(spark, data.path), "instanceid", "action")
    assert plan == [("fast", "keep"), ("modest", "move"), ("saturated", "keep")]


def test_machines_with_non_overlapping_usage_share_reservation(spark, data):
    data.add(
        metric_archive=[
            *make_archive_series("night", march_time(21), [10] * 24),
            *make_archive_series("day", march_time(21, 12), [10] * 24),
        ],
        price_list=[
            make_rate("a", "m5.large", 1.0),
            make_rate("b", "y", 1.1),
            make_reserved_rate("c", "y", 0.6),
        ],
        network_docs=[make.make_network_doc(1, [5], instancetype="y")],
        limit_checks=[],
    )
    plan_df = jobs.fleet_migration_plan(spark, data.path)
    assert tuples(plan_df, "target_type", "pool_reservations") == [("y", 1)] * 2
    assert sum(cost for (cost,) in tuples(plan_df, "planned_cost")) == pytest.approx(
        14.4
    )


def test_migration_cost_is_near_brute_force_optimum_for_small_fleets(spark, data):
    rng, n_periods = Random(4), 12
    # (region, vCPU count) -> (on-demand hourly price, reserved hourly price).
    pool_prices = {(EAST, 2): (1.0, 0.9), (EAST, 4): (1.6, 0.7), (EAST, 8): (2.5, 1.2)}
    pool_prices |= {(WEST, 4): (1.2, 0.8), (WEST, 8): (2.6, 0.9)}
    for n, ((region, vcpu), (on_demand_price, reserved_price)) in enumerate(
        pool_prices.items()
    ):
        size, overrides = f"m5.{vcpu}", {
            "vcpu": vcpu,
            **(IRELAND if region == WEST else {}),
        }
        offers = [
            make_rate(f"d{n}", size, on_demand_price),
            make_reserved_rate(f"r{n}", size, reserved_price),
        ]
        data.add(
            price_list=[offer | overrides for offer in offers],
            network_docs=[make.make_network_doc(n, [5], instancetype=size)],
        )

    def compute_plan_cost(plan: tuple, fleet: list) -> float:
        total = 0.0
        for pool in set(plan):
            running_counts = Counter(
                t
                for target, (_, periods) in zip(plan, fleet)
                if target == pool
                for t in periods
            )
            on_demand_price, reserved_price = pool_prices[pool]
            total += min(
                count * n_periods * reserved_price
                + on_demand_price
                * sum(max(n - count, 0) for n in running_counts.values())
                for count in range(len(fleet) + 1)
            )
        return total / 2

    optimal_costs = {}
    for account in map(str, range(30)):
        starts = [rng.randrange(n_periods) for _ in range(4)]
        schedules = [
            [(start + n) % n_periods for n in range(rng.randint(3, 8))]
            for start in starts
        ]
        fleet, remaining_quota = [
            (rng.choice([2, 4, 8]), periods) for periods in schedules
        ], rng.randint(0, 2)
        plans = product(
            *([pool for pool in pool_prices if pool[1] >= vcpu] for vcpu, _ in fleet)
        )
        feasible_plans = (
            plan
            for plan in plans
            if sum(region == WEST for region, _ in plan) <= remaining_quota
        )
        optimal_costs[account] = min(
            compute_plan_cost(plan, fleet) for plan in feasible_plans
        )
        machine_attrs = {"accountid": account, "instancetype": "m5.8"}
        data.add(
            metric_archive=[
                make_archive_row(
                    f"{account}-{n}",
                    march_time(21, minute=30 * period),
                    7 * vcpu,
                    **machine_attrs,
                )
                for n, (vcpu, periods) in enumerate(fleet)
                for period in periods
            ],
            limit_checks=[
                make.make_check(
                    march_time(20),
                    make.limit(10 - remaining_quota, 10, WEST),
                    account_id=account,
                )
            ],
        )
    planned_costs_df = (
        jobs.fleet_migration_plan(spark, data.path)
        .groupBy("accountid")
        .sum("planned_cost")
    )
    optimality_gaps = [
        total / optimal_costs[account] - 1
        for account, total in tuples(planned_costs_df)
    ]
    assert (
        -1e-9 < min(optimality_gaps)
        and max(optimality_gaps) < 0.1
        and sum(optimality_gaps) / 30 < 0.01
    )


def test_migration_reduces_cost_within_resource_and_quota_constraints(spark, data_dir):
    def index_reference_rows(query_name: str, *keys: str) -> dict:
        return {
            itemgetter(*keys)(row): row
            for row in run_reference_sql(data_dir, query_name)
        }

    machines = index_reference_rows("priced_machines", "instanceid")
    type_bandwidths = index_reference_rows("type_bandwidths", "instancetype")
    regional_bandwidths = index_reference_rows(
        "regional_bandwidths", "region_code", "instancetype"
    )
    offers = index_reference_rows("list_offers", "region_code", "instancetype")
    plan = records(jobs.fleet_migration_plan(spark, data_dir))
    assert sorted(row["instanceid"] for row in plan) == sorted(machines)

    for row in plan:
        target_key = row["target_region"], row["target_type"]
        if target_key != (row["region_code"], row["instancetype"]):
            machine = machines[row["instanceid"]]
            target_offer = offers[target_key]
            measurements = type_bandwidths[
                row["target_type"]
            ] | regional_bandwidths.get(target_key, {})
            bandwidth = measurements.get(
                "regional_bandwidth", measurements["bandwidth"]
            )
            assert machine["p95_cpu"] * machine["vcpu"] < 60 * target_offer["vcpu"]
            assert machine["memory_gib"] <= target_offer["memory_gib"]
            assert (machine["peak_mbps"] or 0) * 2**20 <= bandwidth
            assert (machine["peak_iops"] or 0) <= 0 or target_offer["has_disk"]

    remaining_quota = {
        (row["account_id"], row["region_code"]): row["limit_value"] - row["usage_value"]
        for row in run_reference_sql(data_dir, "limit_readings")
        if row["check_name"] == "Running machines" and row["age"] == 1
    }
    moved_rows = [row for row in plan if row["target_region"] != row["region_code"]]
    inbound_counts = Counter(map(itemgetter("accountid", "target_region"), moved_rows))
    assert inbound_counts and all(
        count <= remaining_quota[key] for key, count in inbound_counts.items()
    )

    priced_rows = [row for row in plan if row["action"] != "unpriced"]
    pools = group_by_key(
        priced_rows, itemgetter("accountid", "target_region", "target_type")
    ).values()
    savings = [
        sum(row["current_cost"] - row["planned_cost"] for row in pool) for pool in pools
    ]
    assert min(savings) > -1e-9 and sum(savings) > 0
