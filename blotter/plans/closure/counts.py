"""Total and closed case counts per year and area, the base aggregate for all closure reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_if, desc, isnotnull, year

from blotter.functions.numeric import safe_percent
from blotter.functions.parsing import TIME_FORMATS, parse_date
from blotter.functions.vocabulary import CLOSED_STATUSES, is_closed
from blotter.operators.parsed import filter_parsed
from blotter.sources.readers import read_incidents

CLOSURE_COLUMNS = ("date_occ", "area_name", "status_desc")


class ClosureRules(NamedTuple):
    """The accepted timestamp formats, as Spark datetime patterns, and the statuses that count as closed."""

    time_formats: Sequence[str] = TIME_FORMATS
    closed_statuses: Sequence[str] = CLOSED_STATUSES


DEFAULT_RULES = ClosureRules()


def case_count_aggs(
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> tuple[Column, Column]:
    """Return the `total_cases` and `closed_cases` aggregates over incident rows."""
    has_closed_status = is_closed("status_desc", closed_statuses)
    return count("*").alias("total_cases"), count_if(has_closed_status).alias(
        "closed_cases"
    )


def summed_case_count_aggs() -> tuple[Column, Column]:
    """Return the aggregates that roll up pre-aggregated `total_cases` and `closed_cases`."""
    return F.sum("total_cases").alias("total_cases"), F.sum("closed_cases").alias(
        "closed_cases"
    )


def with_close_rate(counts: DataFrame) -> DataFrame:
    """Add `close_rate`, the unrounded percentage of cases that are closed."""
    return counts.withColumn("close_rate", safe_percent("closed_cases", "total_cases"))


def close_rate_sort_order() -> tuple[Column, Column]:
    """Return the sort order used by all rankings: descending close rate, with ties broken by area name."""
    return desc("close_rate"), asc_nulls_last("area_name")


def aggregate_closure_counts(
    incidents: DataFrame,
    keep_null_area: bool = False,
    rules: ClosureRules = DEFAULT_RULES,
) -> DataFrame:
    """Count batch or streaming incident records by `year` of occurrence and exact `area_name`, in one pass.

    Rows without a valid timestamp are dropped. Records are not deduplicated.
    """
    if not keep_null_area:
        incidents = incidents.filter(isnotnull("area_name"))
    with_year = filter_parsed(
        incidents, year=year(parse_date("date_occ", rules.time_formats))
    )
    return with_year.groupBy("year", "area_name").agg(
        *case_count_aggs(rules.closed_statuses)
    )


def read_closure_counts(
    spark: SparkSession,
    data_dir: str,
    keep_null_area: bool = False,
    rules: ClosureRules = DEFAULT_RULES,
) -> DataFrame:
    """Read both extracts and apply `aggregate_closure_counts`."""
    return aggregate_closure_counts(
        read_incidents(spark, data_dir, *CLOSURE_COLUMNS), keep_null_area, rules
    )
