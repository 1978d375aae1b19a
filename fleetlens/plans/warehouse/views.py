"""Spark SQL views for the three reports and for ad hoc queries over the input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlens.functions.numbers import DECIMAL_PATTERN
from fleetlens.functions.rates import BITS_PER_GIGABIT, COUNTER_SECONDS
from fleetlens.operators.partitioning import reduce_within_keys_sql, tasks_for_rows
from fleetlens.plans.metrics.archive import (
    HAS_LONG_TAGS,
    ROW_WIDTH,
    TAGS_DIGEST,
    parse_archive,
)
from fleetlens.plans.prices.offers import STANDARD_OFFER_FILTERS
from fleetlens.plans.thresholds import PERCENTILE_ACCURACY
from fleetlens.sources.catalog import CatalogTable
from fleetlens.sources.landed import price_list_expressions
from fleetlens.sources.schemas import PRICE_FILE_COLUMN_NAMES
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse

REPORT_VIEWS = ["max_report", "p95_report", "network_report"]

_MACHINE_COLUMNS_SQL = "instanceid, instancetags, instancetype, az"
_OFFER_COLUMNS = [
    "vcpu",
    "memory",
    "storage",
    "network_performance",
    "processor_architecture",
]
_OUTPUT_COLUMNS = ["az", "instancetype", *_OFFER_COLUMNS, "priceperunit", "instanceid"]
_REPORT_METRICS = ["cpu", "iops", "network"]


def create_views(spark: SparkSession, data_dir: str) -> None:
    """Create the temporary views `metrics`, `prices`, `network` and `region_names`.

    No data is copied. Metrics are typed, so that arithmetic and `max` work on them. Prices and
    network tests use their source file column names, such as `pre_installed_s/w` and `region`.
    """
    archive_df, prices_df, network_df, regions_df = (
        read_table(spark, data_dir, name)
        for name in ("metric_archive", "price_list", "network_docs", "region_names")
    )
    views = {
        "metrics": parse_archive(archive_df),
        "prices": prices_df.withColumnsRenamed(PRICE_FILE_COLUMN_NAMES),
        "network": network_df.withColumnRenamed("region_code", "region"),
        "region_names": regions_df,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def save_reports(warehouse: Warehouse, cpu_threshold: float) -> None:
    """Create the `REPORT_VIEWS` over the registered `metrics`, `prices` and `network` tables.

    These tables may be landed copies of the input tables or collector job output. The database
    must also contain `region_names`.

    Computing percentiles sorts all rows in a task, so rows are first repartitioned by instance. The
    partition count is based on the current size of `metrics`; save again after the table grows.
    """
    metrics, prices, regions, network = map(
        warehouse.catalog_table, ["metrics", "prices", "region_names", "network"]
    )

    def build_instance_agg_sql(
        prefix: str, agg_template: str, condition: str, source: str
    ) -> str:
        agg_exprs = [
            f"{agg_template.format(name)} AS {prefix}{name}" for name in _REPORT_METRICS
        ]
        return f"""
            SELECT {_MACHINE_COLUMNS_SQL}, {", ".join(agg_exprs)}, {condition} AS is_listed
            FROM {source}
            GROUP BY {_MACHINE_COLUMNS_SQL}
        """

    def build_price_join_sql(prefix: str, instances_sql: str) -> str:
        return f"""
            WITH load AS ({_load_metrics_sql(metrics)}), offers AS ({_offers_sql(prices, regions)}),
            machines AS ({instances_sql})
            SELECT {", ".join([*_OUTPUT_COLUMNS, *(prefix + name for name in _REPORT_METRICS)])}, instancetags
            FROM machines JOIN offers
                ON instancetype = instance_type AND left(az, length(az) - 1) = region_code
            WHERE is_listed
        """

    p95_template = f"percentile_approx({{}}, 0.95, {PERCENTILE_ACCURACY})"
    is_underutilized = (
        f"max(max(cpu)) OVER (PARTITION BY instanceid) < {float(cpu_threshold)!r}D"
    )
    n_cores = warehouse.spark.sparkContext.defaultParallelism
    n_partitions = max(n_cores, tasks_for_rows(metrics.read().count(), ROW_WIDTH))
    max_sql = build_instance_agg_sql(
        "max", "max({})", f"instanceid IS NOT NULL AND {is_underutilized}", "load"
    )
    p95_sql = reduce_within_keys_sql(
        "short_load",
        "instanceid",
        n_partitions,
        partial(build_instance_agg_sql, "p95", p95_template, "true"),
    )
    queries = [
        build_price_join_sql("max", max_sql),
        build_price_join_sql("p95", _wrap_with_tag_digests(p95_sql)),
        _throughput_sql(network, p95_template),
    ]
    for name, query in zip(REPORT_VIEWS, queries):
        warehouse.catalog_table(name).define_view(query)


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Union the saved report views by column name, labeling each row with its `report_name`."""
    report_dfs = [
        warehouse.catalog_table(name).read().withColumn("report_name", lit(name))
        for name in REPORT_VIEWS
    ]
    combined_df = reduce(lambda left, right: left.unionByName(right, True), report_dfs)
    dimension_cols = ["report_name", *_OUTPUT_COLUMNS, "instancetags", "region"]
    return combined_df.select(
        *dimension_cols,
        *(name for name in combined_df.columns if name not in dimension_cols),
    )


def _load_metrics_sql(metrics: CatalogTable) -> str:
    dtypes = dict(metrics.read().dtypes)

    def build_metric_sql(name: str) -> str:
        parsed = (
            f"if({name} RLIKE r'{DECIMAL_PATTERN}', try_cast({name} AS double), NULL)"
        )
        return _finite_sql(parsed if dtypes[name] == "string" else name)

    def build_total_rate_sql(first_col: str, second_col: str, scale: str = "") -> str:
        return " + ".join(
            f"{build_metric_sql(name)} / {COUNTER_SECONDS}{scale}"
            for name in (first_col, second_col)
        )

    return f"""
        SELECT {_MACHINE_COLUMNS_SQL}, {build_metric_sql("cpuutilization")} AS cpu,
            {build_total_rate_sql("diskreadops", "diskwriteops")} AS iops,
            {build_total_rate_sql("networkin", "networkout", " / 1024 / 1024 * 8")} AS network
        FROM {metrics.name}
        WHERE accountid IS NOT NULL
    """


def _wrap_with_tag_digests(query: str) -> str:
    """Wrap a query over `short_load` (`load` with long tags hashed) and restore the original tags.

    This avoids shuffling and sorting a long tag string with every row of its instance.
    """
    tags_expr = f"if({HAS_LONG_TAGS}, {TAGS_DIGEST}, instancetags)"
    return f"""
        WITH short_load AS (SELECT {tags_expr} AS instancetags, * EXCEPT (instancetags) FROM load),
        texts AS (
            SELECT {TAGS_DIGEST} AS digest, instancetags AS tag_text
            FROM (SELECT DISTINCT instancetags FROM load WHERE {HAS_LONG_TAGS})
        )
        SELECT * EXCEPT (instancetags, digest, tag_text),
            coalesce(tag_text, instancetags) AS instancetags
        FROM ({query}) LEFT JOIN texts ON instancetags = digest
    """


def _offers_sql(prices: CatalogTable, regions: CatalogTable) -> str:
    columns = ", ".join(price_list_expressions(prices.read().columns))
    offer_filter = " AND ".join(
        f"{name} = '{value}'" for name, value in STANDARD_OFFER_FILTERS.items()
    )
    return f"""
        SELECT DISTINCT instance_type, region_code, vcpu, memory, storage_text AS storage,
            network_performance, processor_architecture, {_finite_sql("priceperunit")} AS priceperunit
        FROM (SELECT {columns} FROM {prices.name}) JOIN {regions.name} USING (location_name)
        WHERE termtype = 'OnDemand' AND {offer_filter}
    """


def _throughput_sql(network: CatalogTable, p95_template: str) -> str:
    region_col = "region_code" if "region_code" in network.read().columns else "region"
    agg_exprs = {
        "min": "min(bps)",
        "max": "max(bps)",
        "avg": "avg(bps)",
        "p95": p95_template.format("bps"),
    }
    gbps_exprs = (
        f"{expr} / {BITS_PER_GIGABIT} AS `{name}`" for name, expr in agg_exprs.items()
    )
    return f"""
        WITH rates AS (
            SELECT {region_col} AS region, instancetype AS instancetype, {_finite_sql("rate")} AS bps
            FROM {network.name} LATERAL VIEW explode(intervals.sum.bits_per_second) AS rate
        )
        SELECT {", ".join(gbps_exprs)}, region, instancetype
        FROM rates
        GROUP BY region, instancetype
        ORDER BY region, instancetype
    """


def _finite_sql(expr: str) -> str:
    """Return SQL that nulls non-finite values: `x % infinity` is x if x is finite, else NaN."""
    return f"nanvl({expr} % double('infinity'), NULL)"
