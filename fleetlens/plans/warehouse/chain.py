"""End-to-end pipeline from raw samples, listings and price downloads to the peak report."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from fleetlens.functions.clock import as_utc
from fleetlens.plans.metrics.collector import (
    DEFAULT_COLLECTION_CONFIG,
    get_running_machines_as_of,
    metrics_table,
    store_run,
)
from fleetlens.plans.prices.downloads import Downloads
from fleetlens.plans.prices.editions import get_current_prices_table, merge_rates
from fleetlens.plans.prices.offers import get_standard_offers
from fleetlens.plans.sizing.reports import max_report
from fleetlens.sources.warehouse import Warehouse


def run_nightly_pipeline(
    warehouse: Warehouse,
    read_input: Callable[[str], DataFrame],
    run_time: datetime,
    cpu_threshold: float,
) -> DataFrame:
    """Write metrics and prices to the warehouse, then report underused machines from those tables.

    `read_input` loads an input table by name. A failed stage raises, so the report never runs on a
    missing table. Each stage writes a completion marker and is skipped on a restart with the same
    `run_time`.
    """
    run_time = as_utc(run_time)
    metrics = metrics_table(warehouse)
    prices = get_current_prices_table(warehouse)

    def collect_metrics() -> None:
        machines = get_running_machines_as_of(read_input("instance_listings"), run_time)
        store_run(warehouse, read_input("metric_samples"), machines, run_time)

    def update_prices() -> None:
        merge_rates(
            prices,
            read_input("price_list"),
            Downloads.from_lines(read_input("price_lines")).rates(),
        )

    marker = f"chain-{run_time:%Y%m%dT%H%M%S}"
    for table, stage in [(metrics, collect_metrics), (prices, update_prices)]:
        if table.has_finished(marker):
            table.register()
        else:
            stage()
            table.mark_finished(marker)

    run_metrics = metrics.read(DEFAULT_COLLECTION_CONFIG.partitions(run_time.date()))
    offers = get_standard_offers(prices.read(), read_input("region_names"))
    return max_report(run_metrics, offers, cpu_threshold)
