"""Approximate distinct counts, stored as mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
    year,
)

from blotter.functions.parsing import parse_date
from blotter.operators.parsed import filter_parsed
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import write_parquet

_COUNTED_COLUMNS = {"reports": "dr_no", "addresses": "address"}


def approx_distinct_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    precision: int = 13,
) -> DataFrame:
    """Estimate the distinct reports and addresses of each area, per year and (with a null year) over all years.

    All estimates come from sketches persisted per area and year. A sketch has 2^`precision` registers regardless
    of input size; the default uses 8 kB for a typical error of about 1%.
    """

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, so hash the values to include them in the count.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        )

    incidents = read_incidents(
        spark, data_dir, "area_name", "date_occ", *_COUNTED_COLUMNS.values()
    )
    sketches = (
        filter_parsed(
            incidents.filter(isnotnull("area_name")), year=year(parse_date("date_occ"))
        )
        .groupBy("area_name", "year")
        .agg(
            *[
                build_sketch(column).alias(name)
                for name, column in _COUNTED_COLUMNS.items()
            ]
        )
    )
    stored = write_parquet(
        sketches, f"{resolve_output_dir(spark, output_dir)}/distinct_sketches"
    )
    return stored.groupingSets(
        [["area_name", "year"], ["area_name"]], "area_name", "year"
    ).agg(*approx_distinct_aggs())


def approx_distinct_aggs() -> list[Column]:
    """Return aggregates that merge any group of stored sketches into `reports` and `addresses` estimates."""
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _COUNTED_COLUMNS
    ]
