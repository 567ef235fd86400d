"""Ingest delivered CSV files, which may have different column layouts and malformed lines.

Files are read as numbered lines. Only headers are parsed per file; every other line is validated independently, so
one very large file parallelizes as well as many small ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from blotter.functions.csv_lines import (
    field_value,
    parse_header,
    parse_field_lenient,
    find_column_index,
    split_fields,
    split_fields_lenient,
    strip_byte_order_mark,
)
from blotter.functions.text import concat_matching_names
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import with_computed
from blotter.session import run_concurrently
from blotter.sources.catalog import DELIVERED_LINES, INCIDENT_COLUMNS, INCIDENT_HEADERS
from blotter.sources.csv_files import (
    data_lines_with_header_columns,
    read_numbered_lines,
)
from blotter.sources.readers import find_source, read_table
from blotter.sources.workspace import resolve_output_dir, materialize_to_parquet
from blotter.sources.writers import append_new, write_parquet

_LINE_KEY = ("file_name", "line_no")


def load_incident_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into one incident table, regardless of column order, and quarantine invalid lines.

    Lines are keyed by file name and line number, so reloading the same files is idempotent. Returns all stored
    lines; rejected lines have a `reject_reason` (see `parse_and_validate_lines`) instead of values.
    """
    folder = resolve_output_dir(spark, output_dir)
    lines_df = read_delivered_lines(spark, data_dir)
    validated_df = materialize_to_parquet(parse_and_validate_lines(lines_df))
    is_accepted = col("reject_reason").isNull()
    outputs = {
        "delivered_incidents": validated_df.filter(is_accepted).select(
            *_LINE_KEY, *INCIDENT_COLUMNS
        ),
        "rejected_lines": validated_df.filter(~is_accepted).select(
            *_LINE_KEY, "line", "reject_reason"
        ),
    }
    append = partial(append_new, key=_LINE_KEY, within=lines_df.select("file_name"))
    writes = [partial(append, df, f"{folder}/{name}") for name, df in outputs.items()]
    accepted_df, rejected_df = run_concurrently(spark, writes)
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(*_LINE_KEY, "reject_reason", *INCIDENT_COLUMNS)


def salvage_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Convert malformed CSV files to Parquet line by line, rejecting nothing, so a bad quote can't affect other rows.

    Reads `paths`, defaulting to `<data_dir>/deliveries`. Columns are mapped using each file's own header. An unclosed
    quote extends to the end of its line, missing fields and columns are null, and blank lines are skipped.
    """
    lines_df = read_numbered_lines(spark, paths or f"{data_dir}/deliveries").filter(
        trim("line") != ""
    )
    header_names = parse_header(col("line"))
    positions = struct(
        *[
            find_column_index(header_names, name).alias(column)
            for column, name in INCIDENT_HEADERS.items()
        ]
    )
    parsed_df = with_computed(
        data_lines_with_header_columns(lines_df, places=positions),
        fields=split_fields_lenient("line"),
    )
    values = [
        parse_field_lenient(get("fields", _column_position(column))).alias(column)
        for column in INCIDENT_COLUMNS
    ]
    return write_parquet(
        parsed_df.select("file_name", *values),
        f"{resolve_output_dir(spark, output_dir)}/salvaged_incidents",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the expected schema, and whether it is safe to read by position."""
    lines_df = read_delivered_lines(spark, data_dir)
    positions = array(*[_column_position(column) for column in INCIDENT_COLUMNS])
    matched_positions = array_compact(positions)
    unknown_headers = F.filter(
        "titles", lambda name: ~array_contains(_expected_headers(), name)
    )
    return (
        lines_df.groupBy("file_name")
        .agg(count_if(col("line_no") > 1).alias("data_lines"))
        .join(_parse_file_headers(lines_df), "file_name", "left")
        .select(
            "file_name",
            "data_lines",
            concat_matching_names(
                {
                    column: _column_position(column).isNull()
                    for column in INCIDENT_COLUMNS
                }
            ).alias("missing_columns"),
            coalesce(array_size(unknown_headers), lit(0)).alias("unknown_titles"),
            (matched_positions != sort_array(matched_positions)).alias("reordered"),
            col("titles").eqNullSafe(_expected_headers()).alias("safe_by_position"),
        )
    )


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into the twelve incident columns, or return its `reject_reason` and raw `line`.

    The reason is the first that applies: `bad_header` (missing, badly quoted or without the report number), `blank`,
    `repeated_header`, `bad_quoting`, `field_count` or `no_report_number`. Columns missing from a file are null.
    """
    line = col("line")
    values = {
        column: field_value(get("fields", _column_position(column)))
        for column in INCIDENT_COLUMNS
    }
    reason = (
        when(_column_position("dr_no").isNull(), "bad_header")
        .when(line == "", "blank")
        .when(strip_byte_order_mark(line) == col("header"), "repeated_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") != col("width"), "field_count")
        .when(values["dr_no"].isNull(), "no_report_number")
    )
    headers_df = _parse_file_headers(lines_df).select(
        "file_name", "header", "places", array_size("titles").alias("width")
    )
    data_lines_df = lines_df.filter(col("line_no") > 1).join(
        prepare_lookup(headers_df), "file_name", "left"
    )
    validated_df = with_computed(
        with_computed(data_lines_df, fields=split_fields(line)), reject_reason=reason
    )
    accepted_values = [
        when(col("reject_reason").isNull(), value).alias(name)
        for name, value in values.items()
    ]
    rejected_line = when(col("reject_reason").isNotNull(), line).alias("line")
    return validated_df.select(
        *_LINE_KEY, rejected_line, "reject_reason", *accepted_values
    )


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered lines table in `data_dir`, falling back to the files in `<data_dir>/deliveries`."""
    if find_source(spark, data_dir, DELIVERED_LINES):
        return read_table(spark, data_dir, DELIVERED_LINES)
    return read_numbered_lines(spark, f"{data_dir}/deliveries").select(
        *DELIVERED_LINES.columns
    )


def _parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's `header`, lowercase `titles` (null if unparseable) and the first position of each column."""
    header = col("header")
    header_names = transform(
        split_fields(header),
        lambda field: lower(trim(coalesce(field_value(field), lit("")))),
    )
    positions = [
        find_column_index("titles", name).alias(column)
        for column, name in INCIDENT_HEADERS.items()
    ]
    return (
        lines_df.filter(col("line_no") == 1)
        .select("file_name", strip_byte_order_mark(col("line")).alias("header"))
        .withColumn("titles", when(header != "", header_names))
        .withColumn("places", struct(*positions))
    )


def _column_position(column: str) -> Column:
    return col("places")[column]


def _expected_headers() -> Column:
    return lit([name.lower() for name in INCIDENT_HEADERS.values()])
