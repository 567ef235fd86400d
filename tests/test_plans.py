"""Test the physical plan properties that job performance depends on at scale."""

import re

import pytest
from pyspark.sql.functions import col, least, lit

from blotter.jobs import JOBS
from blotter.operators.joins import prepare_lookup
from blotter.operators.ranking import first_per_key
from blotter.plans.closure.counts import read_closure_counts
from blotter.plans.closure.top_areas import closure_top_areas_sql
from blotter.plans.stations.distance import weapon_distances
from blotter.session import temporary_settings
from tests.support import final_plan, sample_dir


def scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan parquet \[(.*?)]", plan)))
    )


def test_closure_counts_read_three_columns_and_shuffle_once(spark):
    plan = final_plan(read_closure_counts(spark, sample_dir("sf0.001")))
    assert scanned_columns(plan) == {"date_occ", "area_name", "status_desc"}
    assert "PushedFilters: [IsNotNull(area_name)]" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_date_filter_does_not_duplicate_parsing(spark):
    assert (
        final_plan(read_closure_counts(spark, sample_dir("sf0.001"))).count("RLIKE")
        == 1
    )
    closure_top_areas_sql(spark, sample_dir("sf0.001"))
    assert not re.search(r"Filter .*RLIKE", final_plan(spark.table("closure_summary")))


def test_weapon_distances_shuffle_only_reports_and_totals(spark):
    plan = final_plan(weapon_distances(spark, sample_dir("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 2
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#", plan)) == {
        "dr_no",
        "division",
        "mo_code",
    }
    assert not re.search("Python|Arrow|SortMergeJoin|Cartesian|NestedLoop", plan)
    assert re.search(r"\*\(\d+\) Project .*array_min", plan)


@pytest.mark.parametrize("job", ["victim_age_bands_udf", "nearest_station_catchment"])
def test_python_udf_is_evaluated_once_with_arrow(spark, job):
    plan = final_plan(JOBS[job](spark, sample_dir("sf0.001")))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_first_per_key_applies_window_group_limit_before_shuffle(spark):
    plan = final_plan(
        first_per_key(
            spark.range(100).withColumn("key", col("id") > 5), ["key"], ["id"]
        )
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_prepare_lookup_broadcasts_if_small_and_enables_skew_join_otherwise(spark):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", least("id", lit(3_000))
    )
    lookup_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" in final_plan(df.join(prepare_lookup(lookup_df), "key"))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, low_threshold_conf):
        assert "skew=true" not in final_plan(df.join(lookup_df, "key"))
        assert "SortMergeJoin(skew=true)" in final_plan(
            df.join(prepare_lookup(lookup_df), "key")
        )
