"""Build a postal zone master table from three sources whose keys may lack leading zeros or have extra spaces."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lpad,
    struct,
    trim,
    upper,
    when,
)

from blotter.functions.geo import is_valid_point
from blotter.functions.parsing import parse_currency, parse_integer, parse_number
from blotter.operators.parsed import with_computed
from blotter.session import run_concurrently
from blotter.sources.catalog import BLOCK_ZONES, CENSUS, INCOME
from blotter.sources.readers import read_table
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import write_parquet


def build_zone_master(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the income, census and block sources on normalised ZIP code and write the zone master table.

    Each metric is the zone's maximum positive value, and `blocks` counts its distinct valid points. Also writes a
    crosswalk from raw to normalised keys, and quarantines rows whose key can't be normalised.
    """
    tables = [
        read_table(spark, data_dir, t).withColumn("source", lit(t.name))
        for t in (INCOME, CENSUS, BLOCK_ZONES)
    ]
    raw = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    df = with_computed(
        raw.withColumnRenamed("zip_code", "raw_key"),
        zip_code=normalise_zip_code(col("raw_key")),
    )
    valid_df = df.filter(isnotnull("zip_code"))
    outputs = {
        "zone_master": _aggregate_by_zone(valid_df),
        "zone_crosswalk": valid_df.select("raw_key", "zip_code").distinct(),
        "quarantined_zones": df.filter(isnull("zip_code")).drop("zip_code"),
    }
    folder = resolve_output_dir(spark, output_dir)
    return run_concurrently(
        spark,
        [
            partial(write_parquet, out, f"{folder}/{name}")
            for name, out in outputs.items()
        ],
    )[0]


def normalise_zip_code(raw_key: Column) -> Column:
    """Trim and zero-pad a ZIP code of up to five digits with an optional ZIP+4 suffix; return null if malformed."""
    key = trim(raw_key)
    return when(
        key.rlike(r"\A\d{1,5}(-\d{4})?\z"),
        lpad(key, when(key.contains("-"), 10).otherwise(5), "0"),
    )


def _aggregate_by_zone(df: DataFrame) -> DataFrame:
    metrics = {
        "population": parse_integer("total_population").cast("bigint"),
        "household_size": parse_number("average_household_size"),
        "household_income": parse_currency("estimated_median_income"),
    }
    return (
        with_computed(df, **metrics, lat=parse_number("lat"), lon=parse_number("lon"))
        .groupBy("zip_code")
        .agg(
            F.min(upper("community")).alias("community"),
            *[F.max(when(col(name) > 0, col(name))).alias(name) for name in metrics],
            count_distinct(
                when(is_valid_point("lat", "lon"), struct("lat", "lon"))
            ).alias("blocks"),
            count_if(col("raw_key") != col("zip_code")).alias("repaired_rows"),
        )
    )
