"""Top areas per year by closure rate, in three published variants.

The variants differ in rounding. For 23 closed cases out of 160, the rate is about 14.375 unrounded, 14.37 when rounded
as a double, and 14.38 when rounded as a decimal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from blotter.functions.parsing import TIME_FORMATS
from blotter.functions.text import python_literal
from blotter.functions.vocabulary import CLOSED_STATUSES
from blotter.operators.ranking import top_per_group
from blotter.plans.closure.counts import (
    CLOSURE_COLUMNS,
    DEFAULT_RULES,
    ClosureRules,
    close_rate_sort_order,
    read_closure_counts,
)
from blotter.plans.sql_views import create_incidents_view
from blotter.sources.workspace import checkpoint, resolve_run_dir
from blotter.sources.writers import log_lines, write_csv, write_lines

# Published output format: year, rank, area and closure rate.
_LINE_FORMAT = "(%d, %d, %s, %s)"

_SUMMARY_VIEW_SQL = """
CREATE OR REPLACE TEMPORARY VIEW closure_summary AS
SELECT year, area_name, count(*) AS total_cases, count_if(closed) AS closed_cases,
       round(CAST(100 * count_if(closed) AS DECIMAL(18)) / CAST(count(*) AS DECIMAL(18)), 2) AS close_rate
FROM incidents
WHERE area_name IS NOT NULL
GROUP BY ALL
HAVING count(year) > 0 -- In WHERE, this test would parse every date a second time.
"""

_RANKING_SQL = """
WITH standings AS (
    SELECT year, area_name, total_cases, closed_cases, double(close_rate) AS close_rate,
           row_number() OVER best_first AS rank
    FROM closure_summary
    WINDOW best_first AS (PARTITION BY year ORDER BY close_rate DESC, area_name))
SELECT * FROM standings WHERE rank <= :top
"""


def closure_top_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    top: int = 3,
    time_formats: Sequence[str] = TIME_FORMATS,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Rank areas by unrounded closure rate and write the top areas per year to a single text file.

    Areas with no closed cases are excluded, and rows with a null area are ranked as one group. The run directory must
    not already exist, which prevents accidentally overwriting a published ranking.
    """
    ranking = _sort_for_report(
        unrounded_top_areas(
            spark, data_dir, top, ClosureRules(time_formats, closed_statuses)
        )
    )
    line = format_string(
        _LINE_FORMAT, "year", "rank", python_literal("area_name"), "close_rate"
    )
    write_lines(
        ranking,
        line,
        ["year", "rank"],
        resolve_run_dir(spark, output_dir, "closure_top_areas", run_id),
    )
    return log_lines(ranking, line)


def unrounded_top_areas(
    spark: SparkSession,
    data_dir: str,
    top: int = 3,
    rules: ClosureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `closure_top_areas` ranking without writing it."""
    counts = read_closure_counts(
        spark, data_dir, keep_null_area=True, rules=rules
    ).filter(col("closed_cases") > 0)
    ranking = top_per_group(
        counts.withColumn("close_rate", _close_rate_percent()),
        ["year"],
        close_rate_sort_order(),
        top,
    )
    return ranking.select("year", "rank", "area_name", "close_rate")


def closure_top_areas_rounded(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    top: int = 3,
    time_formats: Sequence[str] = TIME_FORMATS,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Rank areas by closure rate, rounded as a double to two places, and append the top areas per year as CSV."""
    counts = read_closure_counts(
        spark, data_dir, rules=ClosureRules(time_formats, closed_statuses)
    )
    rates = counts.withColumn("close_rate", F.round(_close_rate_percent(), 2))
    ranking = _sort_for_report(
        top_per_group(rates, ["year"], close_rate_sort_order(), top)
    )
    write_csv(
        ranking,
        resolve_run_dir(spark, output_dir, "closure_top_areas_rounded", run_id),
        "append",
    )
    return ranking


def closure_top_areas_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    top: int = 3,
    time_formats: Sequence[str] = TIME_FORMATS,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Rank areas in SQL by closure rate, rounded as a decimal, and append the top areas per year as CSV.

    The `incidents` and `closure_summary` views remain in the session for ad hoc queries.
    """
    create_incidents_view(
        spark, data_dir, CLOSURE_COLUMNS, ClosureRules(time_formats, closed_statuses)
    )
    spark.sql(_SUMMARY_VIEW_SQL)
    ranking = _sort_for_report(spark.sql(_RANKING_SQL, args={"top": top}))
    write_csv(
        ranking,
        resolve_run_dir(spark, output_dir, "closure_top_areas_sql", run_id),
        "append",
    )
    return ranking


def _close_rate_percent() -> Column:
    """Return the closure percentage. Divide before scaling: reordering can change the last bit and thus the rounding."""
    return col("closed_cases") / col("total_cases") * 100


def _sort_for_report(ranking: DataFrame) -> DataFrame:
    """Sort the small ranking in one partition and checkpoint it for reuse by the writer and the caller."""
    return checkpoint(ranking.coalesce(1).sortWithinPartitions("year", "rank"))
