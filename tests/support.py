"""Helpers for building small test datasets and comparing results."""

import csv
import json
import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from blotter import expected
from blotter.sources import catalog

TABLES = {
    table.name: table
    for table in (
        *catalog.EXTRACTS,
        catalog.DELIVERED_LINES,
        catalog.STATUS_UPDATES,
        catalog.STATIONS,
        catalog.DICTIONARY_LINES,
        catalog.INCOME,
        catalog.CENSUS,
        catalog.BLOCK_ZONES,
    )
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def format_raw_time(timestamp: datetime) -> str:
    return timestamp.strftime("%m/%d/%Y %I:%M:%S %p")


def listing(dr_no: str | int, **values: str | None) -> dict[str, str | None]:
    """Build a synthetic incident row with valid defaults, overridden by `values`."""
    return {
        "dr_no": str(dr_no),
        "date_rptd": "03/02/2021 12:00:00 AM",
        "date_occ": "03/01/2021 10:00:00 PM",
        "area_name": "Harbour",
        "crm_cd_desc": "THEFT",
        "mocodes": "0100",
        "vict_age": "30",
        "premis_desc": "STREET",
        "status_desc": "Invest Cont",
        "address": "100 MAIN ST",
        "lat": "34.0",
        "lon": "-118.0",
        **values,
    }


def write_table(
    path: Path, table: catalog.Table, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write rows, given as mappings or as sequences in column order, to a single Parquet file."""
    schema = pa.schema(
        [(column, ARROW_TYPES[table.type_of(column)]) for column in table.columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(_rows_as_mappings(table, rows), schema), path)


def write_raw_csv(
    path: Path,
    table: catalog.Table,
    rows: Iterable[Mapping | Sequence],
    columns: Sequence[str] = (),
):
    """Write rows to a single CSV file with raw headers. `columns` selects and orders the columns (default: all)."""
    columns = columns or table.columns
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(table.headers[column] for column in columns)
        writer.writerows(
            [row[column] for column in columns]
            for row in _rows_as_mappings(table, rows)
        )


def write_raw_files(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write raw source files and return their directory. The later extract has its columns in reverse order."""
    for table in (*catalog.EXTRACTS, catalog.STATIONS, catalog.INCOME, catalog.CENSUS):
        columns = table.columns[::-1] if table is catalog.LATER_EXTRACT else ()
        write_raw_csv(
            data_dir / f"{table.name}.csv", table, tables[table.name], columns
        )
    (data_dir / "mo_code_lines.txt").write_text(
        "".join(f"{line}\n" for (line,) in tables["mo_code_lines"]), "utf-8"
    )
    return str(data_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from Spark's text, CSV or JSON part files in a directory, in filename order."""
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


def read_output_metrics(output_dir: Path) -> dict[str, Any]:
    (line,) = read_output_lines(output_dir)
    return json.loads(line)


def great_circle_m(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    """Compute distances in metres with the spherical Vincenty formula, independent of the formula under test."""
    lat_a = np.radians(lat_a)
    lat_b = np.radians(lat_b)
    delta_lon = np.radians(np.subtract(lon_b, lon_a))
    north = np.cos(lat_a) * np.sin(lat_b) - np.sin(lat_a) * np.cos(lat_b) * np.cos(
        delta_lon
    )
    cos_angle = np.sin(lat_a) * np.sin(lat_b) + np.cos(lat_a) * np.cos(lat_b) * np.cos(
        delta_lon
    )
    return 6_371_000 * np.arctan2(
        np.hypot(np.cos(lat_b) * np.sin(delta_lon), north), cos_angle
    )


def min_mean_distance(lat, lon, weight) -> float:
    """Minimise weighted mean distance by coarse-to-fine grid search, seeded with a global grid and the input points."""

    def compute_mean_distances(candidates: np.ndarray) -> np.ndarray:
        return (
            great_circle_m(candidates[:, :1], candidates[:, 1:], lat, lon)
            @ weight
            / weight.sum()
        )

    candidates = np.vstack(
        [np.column_stack([lat, lon]), np.mgrid[-90:91:4, -180:180:4].reshape(2, -1).T]
    )
    for step in 2 * 0.6 ** np.arange(30):
        best = candidates[np.argsort(compute_mean_distances(candidates))[:8]]
        candidates = (
            best[:, None] + np.mgrid[-3:4, -3:4].reshape(2, -1).T * step
        ).reshape(-1, 2)
    return compute_mean_distances(candidates).min()


def make_data_dir(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the given rows as Parquet tables and return their directory. Unspecified tables are written empty."""
    assert tables.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_table(data_dir / f"{name}.parquet", table, tables.get(name, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def query_views(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs in scope and return its rows."""
    return to_tuples(run_sql(data_dir, f"WITH {expected.SHARED_CTES} FROM ({sql})"))


def expected_result(data_dir: str, job: str) -> pa.Table:
    """Return the result of the job's reference SQL query."""
    return run_sql(
        data_dir, expected.load_query_with_ctes(expected.find_sql_files()[job])
    )


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert a result to a list of tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(result: DataFrame | pa.Table, expected_rows: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = sorted(to_tuples(result), key=_row_sort_key), sorted(
        expected_rows, key=_row_sort_key
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (
        len(expected_rows),
        [],
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:3]}"


def assert_same_table(result_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that the result matches the expected table's column names, types and rows."""
    actual_table = result_df.toArrow()
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} for {_column_types(expected_table)}"
    assert_rows(actual_table, to_tuples(expected_table))


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(df: DataFrame) -> float:
    """Run a query and return its total uncompressed shuffle size in bytes."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan
    )
    return sum(
        float(amount) * 1024 ** ["B", "KiB", "MiB", "GiB"].index(unit)
        for amount, unit in sizes
    )


def _rows_as_mappings(
    table: catalog.Table, rows: Iterable[Mapping | Sequence]
) -> list[Mapping]:
    return [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(a: Any, b: Any) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
