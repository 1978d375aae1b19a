"""Parallel reader for CSV files with a preamble and multiline fields.

Spark's CSV reader processes such a file in a single task, cannot skip records before the header,
and expects one header for all files. Here files are rows of (file_id, line_no, line_text), and each
file is distributed across tasks in blocks of lines. A quote opens a quoted field only at the start
of the field, and is escaped by doubling inside it. Anywhere else it is a literal, as in 2.5" SSD.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from fleetlens.functions import with_column_evaluated_once
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.sequences import running_total
from fleetlens.sources.folders import escape_glob
from fleetlens.sources.scratch import materialize

LINES_PER_BLOCK = 5_000

# A field is an optional quoted part (required if it starts with a quote), then text up to a comma.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under `folder`. Files are numbered from 1 in path order.

    Line numbers increase within a file, but have gaps at input split boundaries.
    """
    raw_df = spark.read.text(
        escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    )
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    file_ids_df = running_total(
        lines_df.select("path").distinct(), [], ["path"], lit(1)
    )
    split_line_no = row_number().over(
        Window.partitionBy("path", "split_start").orderBy("position")
    )
    # A split of n bytes has at most n + 1 lines, so line numbers never overlap between splits.
    numbered_df = lines_df.withColumn("line_no", col("split_start") * 2 + split_line_no)
    return numbered_df.join(file_ids_df, "path").selectExpr(
        "running AS file_id", "line_no", "line_text"
    )


def read_records(
    lines_df: DataFrame, n_preamble_records: int, lines_per_block: int = LINES_PER_BLOCK
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse lines and return the headers, the data records and the lines of headerless files.

    Headers are (file_id, fields). Records are (file_id, record_no, line_no, text, fields), numbered
    from 1. Empty fields are null. A record truncated by the end of its file can be arbitrarily
    long, so it is kept as one row per line, with null `fields`.
    """
    numbered_df = _number_records(lines_df, lines_per_block).withColumn(
        "record_no", (col("record_no") - (n_preamble_records + 1)).cast("int")
    )
    has_header = col("whole_records") > n_preamble_records
    records_df = _assemble_records(numbered_df.filter(has_header).drop("whole_records"))

    parsed_df = with_column_evaluated_once(
        records_df, "fields", when(~col("cut_off"), _parse_fields(col("text")))
    )
    headers_df = parsed_df.filter("record_no = 0").select("file_id", "fields")
    headerless_df = numbered_df.filter(~has_header).select("file_id", "line_no", "text")
    return headers_df, parsed_df.filter("record_no > 0").drop("cut_off"), headerless_df


def _parse_fields(text: Column) -> Column:
    def decode_field(quoted: Column, unquoted: Column) -> Column:
        value = concat(replace(quoted, lit('""'), lit('"')), unquoted)
        return when((quoted != "") | (unquoted != ""), value)

    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    terminated = concat(without_cr, lit(","))
    pattern = lit(rf"\G{_FIELD_PATTERN},")
    return zip_with(
        *(regexp_extract_all(terminated, pattern, group) for group in (1, 2)),
        decode_field,
    )


def _assemble_records(numbered_df: DataFrame) -> DataFrame:
    """Merge each complete record into one row. Only the few multiline records are shuffled."""
    ordered_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    multiline_df = (
        numbered_df.filter("spans_lines AND NOT cut_off")
        .groupBy("file_id", "record_no", "cut_off")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(ordered_lines, "\n").alias("text"),
        )
    )
    return (
        numbered_df.filter("cut_off OR NOT spans_lines")
        .drop("spans_lines")
        .unionByName(multiline_df)
    )


def _number_records(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    """Assign a record number to each line, and drop empty lines between records.

    A line continues a record if the previous line ends inside quotes. A block's initial quote state
    is unknown, so its records are counted for both states; a pass over one summary row per block
    then determines which count applies.
    """
    counts_df = materialize(_count_records_within_blocks(lines_df, lines_per_block))
    block_states_df = broadcast_if_small(materialize(_resolve_block_states(counts_df)))
    starts_in_quotes, ends_in_quotes = (
        _quote_state(name, col("entry")) == 1 for name in ("before", "after")
    )
    record_no = col("records_before") + _started_record_count()
    return (
        counts_df.join(block_states_df, ["file_id", "block"])
        .filter(col("filled") | starts_in_quotes)
        .select(
            "file_id",
            record_no.alias("record_no"),
            "line_no",
            "text",
            (starts_in_quotes | ends_in_quotes).alias("spans_lines"),
            (record_no > col("whole_records")).alias("cut_off"),
            "whole_records",
        )
    )


def _count_records_within_blocks(
    lines_df: DataFrame, lines_per_block: int
) -> DataFrame:
    """Add running record counts per block for both initial quote states: `if_outside`, `if_inside`."""

    def ends_in_quotes(text: Column) -> Column:
        return (~text.rlike(_RECORD_PATTERN)).cast("int")

    def count_record_starts(initial_state: int) -> Column:
        is_record_start = col("filled") & (
            _quote_state("before", lit(initial_state)) == 0
        )
        return count_if(is_record_start).over(
            _cumulative_window(["file_id", "block"], "line_no")
        )

    text = col("line_text")
    transitions_df = lines_df.select(
        "file_id",
        expr(f"line_no DIV {lines_per_block} AS block"),
        "line_no",
        text.alias("text"),
        (~text.isin("", "\r")).alias("filled"),
        ends_in_quotes(text).alias("from_outside"),
        ends_in_quotes(concat(lit('"'), text)).alias("from_inside"),
    )
    states_df = _track_quote_state(transitions_df, ["file_id", "block"], "line_no")
    return states_df.withColumns(
        {"if_outside": count_record_starts(0), "if_inside": count_record_starts(1)}
    )


def _resolve_block_states(counts_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state, record offset and its file's complete record count."""
    blocks_df = counts_df.groupBy("file_id", "block").agg(
        max_by(_quote_state("after", lit(0)), "line_no").alias("from_outside"),
        max_by(_quote_state("after", lit(1)), "line_no").alias("from_inside"),
        F.max("if_outside").alias("if_outside"),
        F.max("if_inside").alias("if_inside"),
    )
    running_window = _cumulative_window(["file_id"], "block")
    file_window = Window.partitionBy("file_id")
    n_started = _started_record_count()
    n_truncated = max_by(_quote_state("after", lit(0)), "block").over(file_window)
    return (
        _track_quote_state(blocks_df, ["file_id"], "block")
        .withColumn("entry", _quote_state("before", lit(0)))
        .select(
            "file_id",
            "block",
            "entry",
            (F.sum(n_started).over(running_window) - n_started).alias("records_before"),
            (F.sum(n_started).over(file_window) - n_truncated).alias("whole_records"),
        )
    )


def _track_quote_state(
    segments_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Add the `before` and `after` columns used by `_quote_state` to each segment (line or block).

    A segment ends inside quotes (1) or outside (0): `from_outside` if it started outside them,
    otherwise `from_inside`. Each segment therefore sets, preserves or toggles the state.
    """
    running_window = _cumulative_window(partition_cols, order_col)
    flips = col("flips")
    sets_state = col("from_outside") == col("from_inside")
    base = last(when(sets_state, flips - col("from_outside")), ignorenulls=True).over(
        running_window
    )
    return (
        segments_df.withColumn("flips", F.sum("from_outside").over(running_window))
        .withColumn("after", struct(flips, base.alias("base")))
        .withColumn(
            "before",
            lag("after").over(Window.partitionBy(*partition_cols).orderBy(order_col)),
        )
        .drop("flips", "from_outside", "from_inside")
    )


def _quote_state(boundary: str, initial_state: Column) -> Column:
    """Return 1 if `boundary` is inside quotes, else 0, given the state before the first segment."""
    return (
        coalesce(f"{boundary}.base", initial_state)
        + coalesce(f"{boundary}.flips", lit(0))
    ) % 2


def _started_record_count() -> Column:
    return expr("if(entry = 0, if_outside, if_inside)")


def _cumulative_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
