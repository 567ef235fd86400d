"""Victim counts for public release, generalised to prevent re-identification."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, month, upper, when, year

from blotter.functions.parsing import parse_date, parse_integer
from blotter.functions.vocabulary import age_group
from blotter.operators.parsed import with_computed
from blotter.operators.ranking import first_per_key
from blotter.plans.victims.age_bands import BAND_COLUMNS
from blotter.sources.catalog import INCIDENT_COLUMNS, LATER_EXTRACT
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_csv, write_metrics

# The quasi-identifiers published at each level, from finest to coarsest.
_GENERALISATION_LEVELS = (
    ("offence", "age_band", "area", "year", "month"),
    ("offence", "age_band", "area", "year"),
    ("offence", "age_band", "year"),
    ("offence", "year"),
)


def public_victim_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_reports: int = 5,
) -> DataFrame:
    """Write report counts by offence, age band, area and month as CSV, with no group smaller than `min_reports`.

    Smaller groups are rolled up to the next `level` by dropping the month, then the area, then the age band.
    Any remaining reports are suppressed. Per-level and suppressed totals are written separately as metrics.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    meets_threshold = col("reports") >= min_reports
    unpublished_df = _read_quasi_identifiers(spark, data_dir)
    published_dfs = []
    for level, group_columns in enumerate(_GENERALISATION_LEVELS, start=1):
        counts_df = checkpoint(
            unpublished_df.groupBy(*group_columns).agg(
                F.sum("reports").alias("reports")
            )
        )
        published_dfs.append(
            counts_df.filter(meets_threshold).select(lit(level).alias("level"), "*")
        )
        unpublished_df = counts_df.filter(~meets_threshold)

    release_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), published_dfs
    )
    write_csv(release_df.hint("rebalance"), f"{base_dir}/public_victim_counts")
    levels = {
        **{
            f"level_{level}": level
            for level in range(1, len(_GENERALISATION_LEVELS) + 1)
        },
        "withheld": None,
    }
    totals = [
        F.sum(when(col("level").eqNullSafe(n), col("reports"))).alias(name)
        for name, n in levels.items()
    ]
    all_counts_df = release_df.unionByName(unpublished_df, allowMissingColumns=True)
    write_metrics(all_counts_df.agg(*totals).fillna(0), f"{base_dir}/release_coverage")
    return release_df


def _read_quasi_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quasi-identifiers of each report, deduplicated by `dr_no`.

    Keeps the first row in ascending column order from the latest extract that contains the report. Columns after
    `vict_age` can't affect the result, so they are omitted.
    """
    columns = INCIDENT_COLUMNS[: INCIDENT_COLUMNS.index("vict_age") + 1]
    order_by = [
        col("extract_name") != LATER_EXTRACT.name,
        *map(asc_nulls_last, columns[1:]),
    ]
    reports_df = first_per_key(
        read_incidents(spark, data_dir, *columns), ["dr_no"], order_by
    )
    return with_computed(reports_df, day=parse_date("date_occ")).select(
        upper("crm_cd_desc").alias("offence"),
        age_group(parse_integer("vict_age"), labels=BAND_COLUMNS).alias("age_band"),
        upper("area_name").alias("area"),
        year("day").alias("year"),
        month("day").alias("month"),
        lit(1).alias("reports"),
    )
