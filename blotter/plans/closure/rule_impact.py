"""Compare closure rankings under the standard and custom rules."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, year

from blotter.functions.numeric import safe_percent
from blotter.functions.parsing import TIME_FORMATS, parse_date
from blotter.functions.vocabulary import CLOSED_STATUSES, is_closed
from blotter.operators.ranking import rank_within
from blotter.plans.closure.counts import (
    CLOSURE_COLUMNS,
    DEFAULT_RULES,
    ClosureRules,
    close_rate_sort_order,
)
from blotter.session import run_concurrently
from blotter.sources.catalog import EXTRACTS
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.tables.conversion import convert_source


def closure_rule_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    time_formats: Sequence[str] = TIME_FORMATS,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Convert the raw extracts and compare yearly area rankings under the standard and custom rules.

    To override the extract paths, pass a `DataFolder` or use `--source`. Each rule set excludes records whose
    timestamp it cannot parse, and both exclude records without an area.
    """
    converted_dir = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(convert_source, spark, data_dir, extract, converted_dir)
            for extract in EXTRACTS
        ],
    )
    rule_sets = {
        "standard": DEFAULT_RULES,
        "custom": ClosureRules(time_formats, closed_statuses),
    }

    # Group by the results of both rule sets so the records are counted in a single pass.
    incidents = read_incidents(spark, converted_dir, *CLOSURE_COLUMNS).filter(
        col("area_name") != ""
    )
    rule_cols = [
        struct(
            year(parse_date("date_occ", rules.time_formats)).alias("year"),
            is_closed("status_desc", rules.closed_statuses).alias("closed"),
        ).alias(name)
        for name, rules in rule_sets.items()
    ]
    counts = checkpoint(incidents.groupBy("area_name", *rule_cols).count())
    standard, custom = (_rank_areas(counts, name) for name in rule_sets)
    return standard.join(custom, ["year", "area_name"], "full").fillna(
        0, ["standard_cases", "custom_cases"]
    )


def _rank_areas(counts: DataFrame, rule_set_name: str) -> DataFrame:
    closed_cases = F.sum(when(col("closed"), col("count")).otherwise(0))
    return (
        counts.select("area_name", f"{rule_set_name}.*", "count")
        .filter(isnotnull("year"))
        .groupBy("year", "area_name")
        .agg(
            F.sum("count"),
            safe_percent(closed_cases, F.sum("count")).alias("close_rate"),
        )
        .withColumn("rank", rank_within(["year"], close_rate_sort_order()))
        .toDF(
            "year",
            "area_name",
            f"{rule_set_name}_cases",
            f"{rule_set_name}_rate",
            f"{rule_set_name}_rank",
        )
    )
