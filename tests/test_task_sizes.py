"""Tests that the number of rows sorted per task stays bounded as the input grows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from blotter.operators.runs import collapse_consecutive_runs, sessionise
from blotter.plans.places.addresses import repeat_address_episodes
from tests.support import assert_rows, make_data_dir, final_plan, listing, to_tuples

ROW_PRESERVING_OPERATORS = {
    "episodes": lambda events_df: sessionise(events_df, ["key"], col("id"), 10),
    "runs": lambda events_df: collapse_consecutive_runs(
        events_df, "key", ["id"], "value"
    ),
}


@pytest.mark.parametrize("operator", ROW_PRESERVING_OPERATORS)
def test_large_input_uses_more_partitions_than_session_default(spark, operator):
    events_df = spark.range(1_200_000).withColumns(
        {"key": col("id") % 100_000, "value": col("id")}
    )
    partition_counts_df = (
        ROW_PRESERVING_OPERATORS[operator](events_df)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in to_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 300_000


def test_skewed_address_does_not_reshuffle_other_addresses(spark, tmp_path):
    skewed_rows = [listing(i % 50_000, address="1 BUSY ST") for i in range(100_001)]
    episodes_df = repeat_address_episodes(
        spark,
        make_data_dir(tmp_path, incidents_2020s=[*skewed_rows, *map(listing, "1223")]),
    )
    assert "Exchange" not in final_plan(episodes_df).partition("Union")[0]
    assert_rows(
        episodes_df.select("place", "reports"),
        [("1 BUSY ST", 50_000), ("100 MAIN ST", 3)],
    )
