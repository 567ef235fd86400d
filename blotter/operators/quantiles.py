"""Exact order statistics for low-cardinality values, such as whole days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate to one row per group and distinct value of `value_col`, so that only distinct values are sorted.

    `frequency` is the row count for the `value`, `reached` the group's cumulative count of non-null values including
    it, and `valued` the group's total non-null count. Group the result by the same keys and use the aggregates below.
    """
    window = Window.partitionBy(*keys)
    non_null_count = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    return (
        df.groupBy(*keys, col(value_col).alias("value"))
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "reached": F.sum(non_null_count).over(window.orderBy("value")),
                "valued": F.sum(non_null_count).over(window),
            }
        )
    )


def percentile(p: int) -> Column:
    """Return the nearest-rank percentile: the value at 1-based rank ceil(p * n / 100), without interpolation."""
    return F.min(when(col("reached") * 100 >= col("valued") * p, col("value")))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper_middle = F.min(when(col("reached") * 2 > col("valued"), col("value")))
    return (percentile(50) + upper_middle) / 2


def mean() -> Column:
    """Return the mean of the non-null values."""
    return try_divide(F.sum(col("value") * col("frequency")), F.max("valued"))
