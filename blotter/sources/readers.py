"""Read source tables from a data directory.

A table is the file or directory `<name>.parquet`, `<name>.csv` or `<name>.txt`, whichever is found first, unless a
`DataFolder` overrides its path. Columns may use raw headers or canonical names, in any order; they are resolved
by name, never by position. This lets every job run on both raw files and converted datasets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, split

from blotter.functions.csv_lines import BYTE_ORDER_MARK
from blotter.sources import files
from blotter.sources.catalog import (
    DICTIONARY,
    DICTIONARY_LINES,
    EXTRACTS,
    SOURCE_NAMES,
    Table,
)
from blotter.sources.csv_files import REFUSE, read_csv

ALL_FORMATS = ("parquet", "csv", "txt")
RAW_FORMATS = ("csv", "txt")


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


class DataFolder(str):
    """A data directory path with additional source options. Every batch job accepts one as its `data_dir`.

    `paths` maps table names to path overrides; each is treated as a raw file unless it ends in
    `.parquet`. `open_quotes` tells `read_csv` whether values may span lines.
    """

    paths: Mapping[str, str]
    open_quotes: str

    def __new__(
        cls,
        folder: str = ".",
        paths: Mapping[str, str] | None = None,
        open_quotes: str = REFUSE,
    ) -> Self:
        if unknown_sources := set(paths or ()) - SOURCE_NAMES:
            raise ValueError(
                f"There is no source called {', '.join(sorted(unknown_sources))}"
            )
        self = super().__new__(cls, folder)
        self.paths, self.open_quotes = dict(paths or {}), open_quotes
        return self


class Source(NamedTuple):
    """The path, file format and quote handling mode of a stored table."""

    path: str
    format: str
    open_quotes: str


def find_source(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    formats: Sequence[str] = ALL_FORMATS,
) -> Source | None:
    """Locate a table by its path override if set, otherwise by the first available format. Return None if not found."""
    folder = data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
    paths = {fmt: f"{folder}/{table.name}.{fmt}" for fmt in formats}
    if override_path := folder.paths.get(table.name):
        raw_format = "txt" if table.name == DICTIONARY.name else "csv"
        paths = {
            (
                "parquet"
                if override_path.rstrip("/").endswith(".parquet")
                else raw_format
            ): override_path
        }
    candidates = (
        Source(path, fmt, folder.open_quotes)
        for fmt, path in paths.items()
        if fmt in formats
    )
    return next(
        (source for source in candidates if files.exists(spark, source.path)), None
    )


def read_raw(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    formats: Sequence[str] = ALL_FORMATS,
) -> DataFrame:
    """Read a table as stored, keeping all columns and their original names."""
    source = find_source(spark, data_dir, table, formats)
    if source is None:
        raise FileNotFoundError(
            f"{data_dir} holds no {table.name} as {' or '.join(formats)}"
        )
    if source.format == "csv":
        return read_csv(spark, source.path, source.open_quotes)
    return (
        spark.read.parquet(source.path)
        if source.format == "parquet"
        else spark.read.text(source.path)
    )


def resolve_headers(raw_df: DataFrame, table: Table) -> dict[str, str]:
    """Map canonical column names to source headers, ignoring case and surrounding spaces. Omit missing columns."""
    header_lookup = {
        column.lstrip(BYTE_ORDER_MARK).strip(" ").lower(): column
        for column in reversed(raw_df.columns)
    }
    headers = {
        name: header_lookup.get(header.lower(), header_lookup.get(name))
        for name, header in table.headers.items()
    }
    return {name: header for name, header in headers.items() if header is not None}


def conform_to_schema(
    raw_df: DataFrame, table: Table, columns: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast `columns` (default: all) to match the table schema. Raise if any are missing."""
    headers, columns = resolve_headers(raw_df, table), columns or table.columns
    if missing := [
        f"{table.headers[name]} ({name})" for name in columns if name not in headers
    ]:
        raise MissingColumnError(f"{table.name} lacks {', '.join(missing)}")
    return raw_df.select(
        [
            column_titled(headers[name]).try_cast(table.type_of(name)).alias(name)
            for name in columns
        ]
    )


def column_titled(title: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + title.replace("`", "``") + "`")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, *columns: str
) -> DataFrame:
    """Read the given columns of a table (default: all). Only the requested columns must exist in the source."""
    return conform_to_schema(read_raw(spark, data_dir, table), table, columns)


def read_incidents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Union both incident extracts without deduplicating, tagging each row with its `extract_name`."""
    extract_dfs = [
        read_table(spark, data_dir, extract, *columns).select(
            lit(extract.name).alias("extract_name"), "*"
        )
        for extract in EXTRACTS
    ]
    return reduce(DataFrame.unionByName, extract_dfs)


def parse_dictionary_lines(lines_df: DataFrame) -> DataFrame:
    """Split each `line` at its first space into `mo_code` and `description` (null if there is no space)."""
    parts = split("line", " ", 2)
    return lines_df.select(
        get(parts, 0).alias("mo_code"), get(parts, 1).alias("description")
    )


def read_dictionary(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = ALL_FORMATS
) -> DataFrame:
    """Read the MO code dictionary as `mo_code` and `description`, one row per line, from its raw or parsed form."""
    raw_df = read_raw(spark, data_dir, DICTIONARY, formats)
    return (
        parse_dictionary_lines(conform_to_schema(raw_df, DICTIONARY_LINES))
        if len(raw_df.columns) == 1
        else conform_to_schema(raw_df, DICTIONARY)
    )
