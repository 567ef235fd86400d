"""Add parsed columns to raw data and drop the rows that fail to parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from blotter.functions.geo import is_valid_point
from blotter.functions.parsing import parse_number


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression once per row regardless of downstream references.

    Catalyst pushes filters through a projection by inlining the projected expression into every predicate, which
    would parse a coordinate three times. A generator that emits exactly one row acts as an optimisation barrier.
    Filters on the other columns are still pushed down to the scan.
    """
    computed_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        inline(array(computed_struct))
    )


def filter_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns and drop the rows where any of them is null."""
    return with_computed(df, **columns).dropna(subset=list(columns))


def filter_valid_coordinates(df: DataFrame, on_globe_only: bool = True) -> DataFrame:
    """Parse `lat` and `lon` as doubles and keep the rows where both are non-zero numbers.

    If `on_globe_only` is False, latitudes outside [-90, 90] and longitudes outside [-180, 180] are also kept.
    """
    parsed_df = with_computed(df, lat=parse_number("lat"), lon=parse_number("lon"))
    return parsed_df.filter(
        is_valid_point("lat", "lon")
        if on_globe_only
        else (col("lat") != 0) & (col("lon") != 0)
    )
