"""Input row builders with default values, so tests only specify the fields they care about.

All instances, accounts and prices are synthetic.
"""

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import METRIC_NAMESPACE, METRIC_UNITS, SCHEMAS

PREAMBLE = [
    ["Format", "v1"],
    ["Notice", 'Two "lines"\nof text'],
    ["Date"],
    ["Version"],
    ["Offer"],
]


class InputDataDir:
    """A directory of input tables. Each `add` call appends one Parquet file per given table."""

    def __init__(self, path: Path):
        self.path = str(path)

    def add(self, **tables: Iterable[dict]) -> str:
        for name, rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            temp_path = table_dir / "_unfinished"
            pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
            temp_path.rename(
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            )
        return self.path


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small, multi-partition DataFrame from tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def march_time(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    offset = timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)
    return datetime(2025, 3, 1, tzinfo=UTC) + offset


def sample(
    instance: str, timestamp: datetime, value, metric: str = "CPUUtilization", **columns
) -> dict:
    return {
        "instance_id": instance,
        "metric_namespace": METRIC_NAMESPACE,
        "metric_name": metric,
        "unit": METRIC_UNITS.get(metric),
        "sampled_at": timestamp,
        "sample_value": value,
        "received_at": timestamp + timedelta(minutes=1),
    } | columns


def make_listing(
    instance: str, timestamp: datetime, tags=(), volumes=(), **columns
) -> dict:
    return {
        "instance_id": instance,
        "listed_at": timestamp,
        "account_id": "1",
        "az": "us-east-1a",
        "instance_type": "m5.large",
        "state_name": "running",
        "root_device_type": "ebs",
        "launch_time": march_time(1),
        "instance_tags": [
            tag and {"tag_key": tag[0], "tag_value": tag[1]} for tag in tags
        ],
        "block_devices": [
            {"device_name": "sda", "ebs": {"volume_id": v}} for v in volumes
        ],
    } | columns


def make_run_path(
    day: int, statistic: str = "Maximum", region: str = "us-east-1"
) -> str:
    lookback = f"[2025-03-{day - 5:02d}]-[2025-03-{day:02d}]"
    return f"metrics/{statistic}/2025/03/{day:02d}/{region}-{lookback}.parquet"


def make_archive_row(
    instance: str, timestamp: datetime, cpu, run_day: int = 25, **columns
) -> dict:
    row = {
        "instanceid": instance,
        "file_path": make_run_path(run_day),
        "period_time": timestamp,
        "humanreadabletimestamp": timestamp,
        "accountid": "1",
        "az": "us-east-1a",
        "instancetype": "m5.large",
        "instancetags": "",
        "ebsbacked": "True",
        "volumeids": "",
        "instancelaunchtime": march_time(1),
        "humanreadableinstancelaunchtime": march_time(1),
        "cpuutilization": cpu,
        **dict.fromkeys(
            ["networkin", "networkout", "diskreadops", "diskwriteops"], 0.0
        ),
    } | columns
    return {name: None if value is None else str(value) for name, value in row.items()}


def make_archive_series(
    instance: str, start: datetime, cpu_values: Iterable, **columns
) -> list[dict]:
    """Build archive rows at 30-minute intervals, beginning at `start`."""
    step = timedelta(minutes=30)
    return [
        make_archive_row(instance, start + n * step, cpu, **columns)
        for n, cpu in enumerate(cpu_values)
    ]


def make_rate(code: str, type_name: str | None, price, **columns) -> dict:
    return {
        "ratecode": code,
        "sku": f"sku-{code}",
        "termtype": "OnDemand",
        "effectivedate": date(2024, 10, 1),
        "unit": "Hrs",
        "priceperunit": price,
        "currency": "USD",
        "servicecode": "AmazonEC2",
        "location_name": "US East (N. Virginia)",
        "instance_type": type_name,
        "vcpu": 2,
        "memory": "8 GiB",
        "storage_text": "EBS only",
        "network_performance": "Up to 10 Gigabit",
        "processor_architecture": "64-bit",
        "tenancy": "Shared",
        "operating_system": "Linux",
        "pre_installed_sw": "NA",
    } | columns


def make_reserved_rate(code: str, type_name: str, price, **columns) -> dict:
    terms = {
        "termtype": "Reserved",
        "leasecontractlength": "1yr",
        "purchaseoption": "No Upfront",
    }
    return make_rate(code, type_name, price, **terms | columns)


def to_csv_text(records: Iterable[Sequence], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(records)
    return buffer.getvalue()


def make_line_rows(file_id: int, text: str) -> list[dict]:
    numbered_lines = enumerate(text.split("\n"), 1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in numbered_lines
    ]


def make_download(
    file_id: int, header: Sequence[str], *records: Sequence, tail: str = ""
) -> list[dict]:
    """Build one row per line of a price file; `tail` is raw text appended after the last record."""
    return make_line_rows(file_id, to_csv_text([*PREAMBLE, header, *records]) + tail)


def make_network_doc(
    doc_id: int, gbps: Sequence[float] | None, day: int = 12, **columns
) -> dict:
    return {
        "doc_id": doc_id,
        "region_code": "us-east-1",
        "instancetype": "m5.large",
        "test_start": {"timesecs": int(march_time(day).timestamp())},
        "intervals": gbps
        and [{"sum": {"bits_per_second": value * 1e9}} for value in gbps],
    } | columns


def make_network_test_output(*gbps: float, **overrides) -> str:
    intervals = [{"sum": {"bits_per_second": value * 1e9}} for value in gbps]
    return json.dumps({"start": {}, "intervals": intervals, "end": {}} | overrides)


def make_upload(
    test_id: int, payload: str | None, timestamp: datetime = march_time(26), **columns
) -> dict:
    return {
        "test_id": test_id,
        "account_id": "1",
        "uploaded_at": timestamp,
        "region_code": "us-east-1",
        "instance_type": "m5.large",
        "output_json": payload,
    } | columns


def make_check(timestamp: datetime, *metadata: Sequence[str] | None, **columns) -> dict:
    return {
        "account_id": "1",
        "checked_at": timestamp,
        "check_id": "svclim0001",
        "refresh_status": "success",
        "flagged_resources": [
            {"is_suppressed": False, "metadata": item} for item in metadata
        ],
    } | columns


def limit(
    usage, quota=100, region: str = "us-east-1", name: str = "Running machines"
) -> list:
    """Build the service limit metadata for one flagged resource."""
    return [region, "Compute", name, str(quota), str(usage), "Green"]


def make_inventory_response(
    response_id: int, body, timestamp: datetime = march_time(31), **columns
) -> dict:
    """Build an inventory response page; `body` is either raw text or a list of instances."""
    payload = (
        json.dumps({"Reservations": [{"Instances": body}]})
        if isinstance(body, list)
        else body
    )
    row = {
        "response_id": response_id,
        "account_id": "1",
        "fetched_at": timestamp,
        "response_json": payload,
    }
    return row | columns
