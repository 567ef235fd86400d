"""Aggravated assault victim counts by age band.

The three published counts differ in how they handle age 18 and non-integer ages. None of them deduplicates,
so a report that appears twice is counted twice.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    isnotnull,
    lit,
    udf,
    year,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blotter.functions.parsing import parse_date, parse_integer
from blotter.functions.text import contains_any_keyword
from blotter.functions.vocabulary import (
    AGE_EDGES,
    AGE_LABELS,
    ASSAULT_KEYWORD,
    age_group,
)
from blotter.operators.parsed import filter_parsed
from blotter.sources.readers import read_incidents
from blotter.sources.writers import log_lines

VICTIM_COLUMNS = ("crm_cd_desc", "vict_age")

# Lower bounds of the age bands for the variant that classifies 18-year-olds as children.
EDGES_WITH_18_AS_CHILD = (19, 25, 65)

BAND_COLUMNS = ("children", "young_adults", "adults", "elderly")


def assign_age_bands(
    incidents_df: DataFrame,
    keyword: str = ASSAULT_KEYWORD,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Filter batch or streaming incidents to offences with the keyword and an integer age, and add `age_group`."""
    victims_df = filter_parsed(
        incidents_df.where(contains_any_keyword("crm_cd_desc", keyword)),
        age=parse_integer("vict_age"),
    )
    return victims_df.withColumn("age_group", age_group("age", edges, labels))


def victim_age_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = ASSAULT_KEYWORD,
    edges: Sequence[int] = AGE_EDGES,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Count assault victims by age band, largest count first, excluding missing or unparseable ages."""
    victims_df = assign_age_bands(
        read_incidents(spark, data_dir, *VICTIM_COLUMNS), keyword, edges, labels
    )
    return _log_age_band_counts(
        victims_df.groupBy("age_group").agg(count("*").alias("victims"))
    )


def victim_age_bands_expr(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = ASSAULT_KEYWORD,
    labels: Sequence[str] = AGE_LABELS,
) -> DataFrame:
    """Count assault victims by age band, classifying age 18 and unparseable ages as children.

    This keeps the results comparable with the historical series. Only rows with a null age are excluded.
    """
    age_band = age_group(
        coalesce(parse_integer("vict_age"), lit(0)), EDGES_WITH_18_AS_CHILD, labels
    )
    victims_df = _read_victims_with_age(spark, data_dir, keyword).select(
        age_band.alias("age_group")
    )
    return _log_age_band_counts(
        victims_df.groupBy("age_group").agg(count("*").alias("victims"))
    )


def standard_age_rule(age: str) -> str | None:
    """Map an age string to its standard band, or None if unparseable. Use as a template for custom rules."""
    if re.fullmatch(r"\s*[+-]?\d+\s*", age, re.ASCII) and -(2**31) <= int(age) < 2**31:
        return AGE_LABELS[bisect_right(AGE_EDGES, int(age))]
    return None


def victim_age_bands_udf(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable[[str], Any] = standard_age_rule,
    result_type: str | DataType = "string",
    keyword: str = ASSAULT_KEYWORD,
) -> DataFrame:
    """Count assault victims using a custom Python rule; ages it can't classify form a null group.

    The rule maps a raw age string to a value of `result_type`. Rows are pre-aggregated by age string, so the UDF
    runs once per distinct value rather than once per victim.
    """
    age_counts_df = (
        _read_victims_with_age(spark, data_dir, keyword).groupBy("vict_age").count()
    )
    banded_df = age_counts_df.withColumn(
        "age_group", _null_on_error_udf(rule, result_type)("vict_age")
    )
    return _log_age_band_counts(
        banded_df.groupBy("age_group").agg(F.sum("count").alias("victims"))
    )


def assault_age_bands_by_area(
    spark: SparkSession, data_dir: str, *, keyword: str = ASSAULT_KEYWORD
) -> DataFrame:
    """Cross-tabulate assault victims by year and area, with a column per age band and one for unknown ages."""
    incidents_df = read_incidents(
        spark, data_dir, *VICTIM_COLUMNS, "date_occ", "area_name"
    )
    assaults_df = incidents_df.where(
        contains_any_keyword("crm_cd_desc", keyword) & col("area_name").isNotNull()
    )
    return (
        filter_parsed(assaults_df, year=year(parse_date("date_occ")))
        .withColumn("band", age_group(parse_integer("vict_age"), labels=BAND_COLUMNS))
        .groupBy("year", "area_name")
        .agg(
            *[count_if(col("band") == name).alias(name) for name in BAND_COLUMNS],
            count_if(col("band").isNull()).alias("unknown_age"),
            count("*").alias("victims"),
        )
    )


def _read_victims_with_age(
    spark: SparkSession, data_dir: str, keyword: str
) -> DataFrame:
    incidents_df = read_incidents(spark, data_dir, *VICTIM_COLUMNS)
    return incidents_df.where(contains_any_keyword("crm_cd_desc", keyword)).where(
        isnotnull("vict_age")
    )


def _null_on_error_udf(
    rule: Callable[[str], Any], result_type: str | DataType
) -> Callable[[str], Column]:
    """Wrap `rule` in an Arrow-optimized UDF that returns null if the rule raises or its result can't be cast."""
    arrow_type = to_arrow_type(
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )

    def apply_rule(age: str) -> Any:
        try:
            return (
                pa.scalar(
                    rule(age), arrow_type if pa.types.is_nested(arrow_type) else None
                )
                .cast(arrow_type)
                .as_py()
            )
        except Exception:
            return None

    return udf(apply_rule, result_type, useArrow=True)


def _log_age_band_counts(counts_df: DataFrame) -> DataFrame:
    sorted_df = counts_df.coalesce(1).sortWithinPartitions(
        desc("victims"), asc_nulls_last("age_group")
    )
    return log_lines(
        sorted_df, format_string("%s: %d", col("age_group").cast("string"), "victims")
    )
