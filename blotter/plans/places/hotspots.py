"""Grid-based hotspot detection. A report is counted once in each cell that contains one of its records."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    shiftleft,
    struct,
    when,
    year,
)

from blotter.functions.geo import grid_cell
from blotter.functions.parsing import parse_date
from blotter.operators.components import connected_components
from blotter.operators.parsed import filter_valid_coordinates, filter_parsed
from blotter.operators.ranking import top_per_group
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint

# (row, column) offsets of a cell's 3x3 neighbourhood, including the cell itself.
_NEIGHBOUR_OFFSETS = tuple(product((-1, 0, 1), repeat=2))


def grid_hotspots(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100, top: int = 20
) -> DataFrame:
    """Return each year's top grid cells, ranked by the total reports in the cell and its eight neighbours."""
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "dr_no", "date_occ", "lat", "lon")
    )
    cells = (
        filter_parsed(incidents, year=year(parse_date("date_occ")))
        .groupBy("year", *grid_cell(cells_per_degree))
        .agg(count_distinct("dr_no").alias("reports"))
    )
    # Explode each cell's count across its 3x3 neighbourhood to avoid a self-join.
    neighbourhoods = (
        cells.withColumn("receiver", _explode_cell_offsets(_NEIGHBOUR_OFFSETS))
        .groupBy("year", "receiver")
        .agg(
            F.sum(
                when(
                    F.col("receiver") == struct("cell_row", "cell_col"),
                    F.col("reports"),
                )
            ).alias("reports"),
            F.sum("reports").alias("nearby_reports"),
        )
        .select("year", "receiver.*", "reports", "nearby_reports")
        .filter(isnotnull("reports"))
    )
    sort_order = [desc("nearby_reports"), desc("reports"), "cell_row", "cell_col"]
    top_cells = top_per_group(neighbourhoods, ["year"], sort_order, top)
    return top_cells.select(
        "year", "rank", "cell_row", "cell_col", "reports", "nearby_reports"
    )


def hotspot_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 500,
    times_mean: int = 2
) -> DataFrame:
    """Cluster adjacent dense cells into connected regions, each identified by its lowest (cell_row, cell_col).

    A cell is dense if its report count is at least `times_mean` times the mean of all non-empty cells.
    """
    incidents = filter_valid_coordinates(
        read_incidents(spark, data_dir, "dr_no", "lat", "lon")
    )
    cells = checkpoint(
        incidents.groupBy(*grid_cell(cells_per_degree)).agg(
            count_distinct("dr_no").alias("reports")
        )
    )
    cell_count, report_count = cells.agg(count("*"), F.sum("reports")).first()
    min_reports = -(-times_mean * report_count // cell_count) if cell_count else 0
    dense_cells = cells.filter(F.col("reports") >= min_reports).withColumn(
        "node", _cell_id("cell_row", "cell_col")
    )
    edges = (
        dense_cells.withColumn(
            "next",
            _explode_cell_offsets(
                offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)
            ),
        )
        .select(
            F.col("node").alias("a"),
            _cell_id("next.cell_row", "next.cell_col").alias("b"),
        )
        .join(dense_cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(struct("cell_row", "cell_col")).alias("least_cell"),
            count("*").alias("cells"),
            F.sum("reports").alias("reports"),
            F.max("reports").alias("peak_reports"),
        )
        .select("least_cell.*", "cells", "reports", "peak_reports")
    )


def _explode_cell_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    row, col = F.col("cell_row"), F.col("cell_col")
    cells = [
        struct((row + d_row).alias("cell_row"), (col + d_col).alias("cell_col"))
        for d_row, d_col in offsets
    ]
    return explode(array(*cells))


def _cell_id(row: str, col: str) -> Column:
    return shiftleft(F.col(row).cast("bigint"), 32) + F.col(col)
