"""Entry points for throughput tests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.documents import allow_duplicate_json_keys
from fleetlens.operators.json_fields import count_fields
from fleetlens.plans.inputs import read_list_offers, read_machine_usage
from fleetlens.plans.network import bandwidth, throughput, uploads
from fleetlens.plans.thresholds import PERCENTILE_ACCURACY
from fleetlens.sources.landed import to_network_docs
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def land_network_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw test output into the JSON table `network`, one compact line per test.

    Keeps the latest readable upload per account, day and machine type. Output that is not a single
    JSON object goes to `quarantined_tests`. Returns the landed documents.
    """
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse.for_job(spark, output_dir)
    return uploads.land_documents(warehouse, read_table(spark, data_dir, "speed_tests"))


def land_and_report_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land raw test output, then run `network_report` on the landed JSON files.

    This is the end-to-end pipeline from upload to report. A rerun test replaces the earlier one.
    """
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse.for_job(spark, output_dir)
    uploads.land_documents(warehouse, read_table(spark, data_dir, "speed_tests"))
    return throughput.build_throughput_report(
        to_network_docs(uploads.network_table(warehouse).read())
    )


def speed_test_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upload outcomes per machine type to show which types need retesting.

    An upload is unreadable, failed, incomplete or good. `last_good_at` is the time of the latest
    good upload.
    """
    allow_duplicate_json_keys(spark)
    return uploads.count_outcomes(read_table(spark, data_dir, "speed_tests"))


def infer_network_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path in the raw test output with its JSON type, to detect schema drift.

    Paths have the form 'intervals[].sum.bytes', each with a value count and a test count. Tests
    that `speed_test_outcomes` counts as unreadable contribute no paths.
    """
    allow_duplicate_json_keys(spark)
    tests = uploads.parse_tests(read_table(spark, data_dir, "speed_tests"))
    return count_fields(tests, "test_id", "output").withColumnRenamed(
        "n_documents", "n_tests"
    )


def network_report(
    spark: SparkSession, data_dir: str, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Report the throughput that each machine type reached in each region, in Gbps.

    Minimum, maximum and mean are exact over all intervals of all tests; p95 has a rank error of at
    most 1 / accuracy. Rows are ordered by region and type.
    """
    return throughput.build_throughput_report(
        read_table(spark, data_dir, "network_docs"), accuracy
    )


def network_report_full_runs(
    spark: SparkSession, data_dir: str, n_intervals: int = 60
) -> DataFrame:
    """Report throughput like `network_report`, using only full-length tests and an exact p95.

    A short test may end before throttling sets in, which makes a type look faster than it is.
    """
    return throughput.build_full_run_report(
        read_table(spark, data_dir, "network_docs"), n_intervals
    )


def flatten_network_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tests to one row per minute, with timestamp and Gbps, for charts and plain SQL."""
    return throughput.flatten_intervals(read_table(spark, data_dir, "network_docs"))


def network_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each machine's peak throughput as a fraction of its type's measured bandwidth.

    A machine near 1 is network-bound and must not be downsized for low CPU. `basis` indicates
    whether the bandwidth was measured in its region, elsewhere, or not at all.
    """
    docs = read_table(spark, data_dir, "network_docs")
    return throughput.compute_headroom(read_machine_usage(spark, data_dir), docs)


def network_price_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's tested types by median Gbps per unit price, to place network-heavy work.

    `claim_share` is the fraction of the advertised bandwidth that the tests achieved.
    """
    docs = read_table(spark, data_dir, "network_docs")
    return throughput.rank_by_price_performance(docs, read_list_offers(spark, data_dir))


def network_throttling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether, and in which minute, each test was throttled after its initial burst.

    `sustained_gbps` is the rate to expect for long transfers. Tests with fewer than six values are
    excluded.
    """
    return throughput.detect_throttling(read_table(spark, data_dir, "network_docs"))


def network_stream_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics on the tests' parallel streams, per region and type.

    Fairness is 1 if all streams get the same share. The fastest stream indicates the
    per-connection limit, and retransmits indicate congestion.
    """
    return throughput.compute_stream_fairness(
        read_table(spark, data_dir, "network_docs")
    )


def bandwidth_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 3, 21, tzinfo=UTC),
) -> DataFrame:
    """Predict the peak Gbps of every priced type and region, since only a few are ever tested.

    The model trains only on tests begun before `train_before`. `n_eval` counts the later tests,
    which are held out for evaluation.
    """
    docs = read_table(spark, data_dir, "network_docs")
    return bandwidth.predict_peak_bandwidth(
        docs, read_list_offers(spark, data_dir), train_before
    )
