"""Stratified sampling of closed cases for a manual audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, substring

from blotter.functions.vocabulary import is_closed
from blotter.operators.joins import prepare_lookup
from blotter.operators.ranking import rank_within
from blotter.plans.cases.progress import case_areas
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint

# A prefix of three hex digits splits each area's hash space into 4,096 equal, ordered slices.
_SLICE_DIGITS = 3


def audit_sample(
    spark: SparkSession, data_dir: str, *, seed: str = "audit:", one_in: int = 50
) -> DataFrame:
    """Sample one in `one_in` closed cases per area, rounded up; a seed gives the same sample in any environment.

    Cases are selected in order of the SHA-256 digest of the seed and the report number. Digests are uniformly
    distributed, so per-slice counts identify the slices that contain the sample. Only those are sorted, each
    independently.
    """
    closed_incidents = read_incidents(
        spark, data_dir, "dr_no", "area_name", "status_desc"
    ).filter(is_closed())
    cases = (
        checkpoint(case_areas(closed_incidents))
        .withColumn("digest", sha2(concat(lit(seed), "dr_no"), 256))
        .withColumn("slice", substring("digest", 1, _SLICE_DIGITS))
    )
    area_window = Window.partitionBy("area_name")
    sampled_slices = (
        cases.groupBy("area_name", "slice")
        .count()
        .select(
            "area_name",
            "slice",
            (F.sum("count").over(area_window.orderBy("slice")) - col("count")).alias(
                "drawn_before"
            ),
            F.sum("count").over(area_window).alias("area_cases"),
        )
        .filter(col("drawn_before") * one_in < col("area_cases"))
    )
    return (
        cases.join(prepare_lookup(sampled_slices), ["area_name", "slice"])
        .withColumn(
            "draw_no",
            col("drawn_before")
            + rank_within(["area_name", "slice"], ["digest", "dr_no"]),
        )
        .filter((col("draw_no") - 1) * one_in < col("area_cases"))
        .select("dr_no", "area_name", "draw_no", "area_cases")
    )
