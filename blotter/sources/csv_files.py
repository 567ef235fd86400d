"""Read CSV files of any size with a single grammar, in which a malformed quote never affects other rows.

Spark's built-in reader supports either splittable files or multiline values, and in multiline mode an unclosed
quote silently consumes the rest of the file. This reader always splits files and reads them line by line.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    floor,
    format_string,
    get,
    last,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    replace,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from blotter.functions import ColumnOrName
from blotter.functions.csv_lines import (
    BYTE_ORDER_MARK,
    closes_quotes,
    ends_inside_quotes,
    is_blank,
    parse_field_lenient,
    split_fields_lenient,
    split_records,
)
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import with_computed
from blotter.operators.ranking import first_per_key
from blotter.sources.workspace import checkpoint

# Modes for handling a quote that is still open at the end of a line.
REFUSE, END_WITH_LINE, SPAN_LINES = OPEN_QUOTE_RULES = (
    "refuse",
    "end_with_line",
    "span_lines",
)

# Quote state is tracked within blocks of this many lines, then across blocks. The size doesn't affect results.
_BLOCK_LINES = 10_000

# Disable quoting and use a Unicode noncharacter as separator: Spark reads whole lines but skips and validates headers.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": "\ufdd0",
    "quote": "",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    path: str,
    open_quotes: str = REFUSE,
    watch: Observation | None = None,
) -> DataFrame:
    """Read CSV files that share a header, with all columns as untrimmed strings and empty or missing fields as null.

    LF, CRLF and CR all end a line, and blank lines are skipped. A quote inside a field is literal. `open_quotes`
    controls how a quoted field that is still open at the end of its line is handled:

    - `refuse` fails the job with an error that names the file.
    - `end_with_line` ends the value there. `watch` records the number of such lines in its `open_lines` metric.
    - `span_lines` allows a multiline value if the record is well-formed, and otherwise ends it with the line. This
      requires a shuffle, whereas the other two modes need a single scan.
    """
    if open_quotes not in OPEN_QUOTE_RULES:
        raise ValueError(f"open_quotes must be one of {', '.join(OPEN_QUOTE_RULES)}")
    lines_df = spark.read.csv(path, **_WHOLE_LINE_OPTIONS)
    if not lines_df.columns:
        return lines_df
    header = lines_df.columns[0].removeprefix(BYTE_ORDER_MARK)
    line = col("line")
    column_names = _unique_column_names(header)
    lines_df = lines_df.toDF("line")
    if open_quotes == REFUSE:
        message = "A quote in %s is open at the end of its line. Set open_quotes to span_lines or end_with_line: %.200s"
        error = raise_error(format_string(message, "_metadata.file_path", line))
        line = when(ends_inside_quotes(line), error).otherwise(line)
    elif open_quotes == SPAN_LINES:
        lines_df = _read_multiline_records(spark, path, header, len(column_names))
    elif watch is not None:
        lines_df = lines_df.observe(
            watch, count_if(ends_inside_quotes(line)).alias("open_lines")
        )
    values = [
        parse_field_lenient(get("fields", index)) for index in range(len(column_names))
    ]
    return (
        with_computed(lines_df, fields=split_fields_lenient(line))
        .select(values)
        .toDF(*column_names)
    )


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read text files as `file_path`, `file_name`, `line_no` (1-based) and `line`. Large files are read in splits."""
    block_keys = ("file_path", "file_block_start")
    text_df = spark.read.text(
        [paths] if isinstance(paths, str) else list(paths), lineSep=line_end
    )
    metadata_columns = [f"_metadata.{name}" for name in block_keys]
    lines_df = checkpoint(
        text_df.select(
            *metadata_columns,
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    file_name = url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(F.min("id").alias("first_id"), count("*").alias("lines"))
        .select(
            *block_keys,
            file_name.alias("file_name"),
            (lines_before + 1 - col("first_id")).alias("shift"),
        )
    )
    line_no = (col("id") + col("shift")).alias("line_no")
    return lines_df.join(prepare_lookup(offsets_df), list(block_keys)).select(
        "file_path", "file_name", line_no, "line"
    )


def data_lines_with_header_columns(
    lines_df: DataFrame, **header_exprs: Column
) -> DataFrame:
    """Return the numbered lines after each file's header, adding columns computed once from the header row."""
    headers_df = first_per_key(lines_df, ["file_path"], ["line_no"]).withColumns(
        header_exprs
    )
    lookup_df = prepare_lookup(
        headers_df.select("file_path", col("line_no").alias("header_no"), *header_exprs)
    )
    return (
        lines_df.join(lookup_df, "file_path")
        .filter(col("line_no") > col("header_no"))
        .drop("header_no")
    )


def _read_multiline_records(
    spark: SparkSession, path: str, header: str, width: int
) -> DataFrame:
    """Return each data record as `line`, splitting groups of continuation lines with the full CSV grammar."""
    line = col("line")
    line_groups_df = _group_continuation_lines(
        read_numbered_lines(spark, path, line_end="\n")
    )
    exploded = posexplode(split_records(col("text"), lit(width))).alias("place", "line")
    records_df = line_groups_df.select("*", exploded).select(
        "file_path", struct("start", "place").alias("line_no"), "line"
    )
    error = raise_error(
        format_string(
            "CSV header does not conform to the first file's in %s", "file_path"
        )
    )
    header_matches = when(lower(line) == lower(lit(header)), True).otherwise(error)
    return data_lines_with_header_columns(
        checkpoint(records_df.filter(~is_blank(line))), conforms=header_matches
    ).select("line")


def _group_continuation_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines that a quoted value may span into `text`, keyed by `file_path` and `start` line number.

    A line continues the previous one if the last unescaped quote may have opened a value and the next may close it,
    at any distance. This prevents an unclosed quote from pulling the rest of its file into a single task.
    """
    line = col("line")
    line_no = col("line_no")
    file_keys = ["file_path"]
    block_keys = ["file_path", "block"]
    has_unescaped_quote = replace(line, lit('""')).contains('"')
    leaves_open = when(
        has_unescaped_quote,
        ends_inside_quotes(line) | ends_inside_quotes(concat(lit('"'), line)),
    )
    closes = when(has_unescaped_quote, closes_quotes(line))
    lines_df = lines_df.withColumns(
        {
            "block": floor(line_no / _BLOCK_LINES),
            "leaves_open": leaves_open,
            "closes": closes,
        }
    )

    def lag_non_null(
        column: str, partition_by: Sequence[str], order_by: ColumnOrName
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    quote_line_no = when(has_unescaped_quote, line_no)
    block_boundaries_df = lines_df.groupBy(*block_keys).agg(
        max_by("leaves_open", quote_line_no).alias("leaves_open"),
        min_by("closes", quote_line_no).alias("closes"),
    )
    quote_state_df = block_boundaries_df.select(
        *block_keys,
        lag_non_null("leaves_open", file_keys, "block").alias("open_before"),
        lag_non_null("closes", file_keys, desc("block")).alias("closed_after"),
    )
    is_open = coalesce(
        lag_non_null("leaves_open", block_keys, line_no), "open_before", lit(False)
    )
    will_close = coalesce(
        "closes",
        lag_non_null("closes", block_keys, line_no.desc()),
        "closed_after",
        lit(False),
    )
    marked_df = lines_df.join(prepare_lookup(quote_state_df), block_keys).withColumn(
        "start", when(~(will_close & is_open), line_no)
    )
    start_in_block = coalesce(
        "start", lag_non_null("start", block_keys, line_no)
    ).alias("start")
    marked_df = checkpoint(marked_df.select(*block_keys, line_no, line, start_in_block))

    last_starts_df = marked_df.groupBy(*block_keys).agg(F.max("start").alias("start"))
    previous_starts_df = last_starts_df.select(
        *block_keys, lag_non_null("start", file_keys, "block").alias("start_before")
    )
    return (
        marked_df.join(prepare_lookup(previous_starts_df), block_keys)
        .groupBy("file_path", coalesce("start", "start_before").alias("start"))
        .agg(
            array_join(
                sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
            ).alias("text")
        )
    )


def _unique_column_names(header: str) -> list[str]:
    """Parse the header into unique column names, appending the column index to empty or duplicate names."""
    names = []
    for index, name in enumerate(next(csv.reader([header]))):
        names.append(
            name
            if name and name.lower() not in map(str.lower, names)
            else f"{name}_c{index}"
        )
    return names
