"""Test that filtering by a key list shuffles few unmatched rows, even if the list is too large to broadcast."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif

from blotter.operators import joins
from blotter.plans.quality.repeats import reconcile_extracts
from blotter.session import temporary_settings
from blotter.tables.retention import purge_juvenile_cases
from tests.support import assert_rows, make_data_dir, listing, shuffled_bytes

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "1"}
LISTINGS, LONG_ADDRESS = 2_000, "A" * 1_000


@pytest.mark.parametrize(
    ("threshold", "most_words"), [("10m", 1_000), ("-1", 1_000), ("1", 1_000), ("1", 2)]
)
def test_key_filter_splits_rows_exactly_even_when_saturated(
    spark, monkeypatch, threshold, most_words
):
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    df = spark.range(1_000).withColumn(
        "key", nullif(col("id") % 500, lit(0)).cast("string")
    )
    all_rows = {
        (row_id, str(row_id % 500) if row_id % 500 else None) for row_id in range(1_000)
    }
    expected_matches = {
        (row_id, key) for row_id, key in all_rows if key and row_id % 10 == 0
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        key_filter = joins.KeyFilter(df.filter(col("id") % 10 == 0).select("key"))
        assert_rows(key_filter.listed(df), expected_matches)
        assert_rows(key_filter.unlisted(df), all_rows - expected_matches)


def test_purge_does_not_shuffle_retained_rows(spark, tmp_path, monkeypatch):
    old_case = {
        "date_occ": "1/1/2015 1:00:00 AM",
        "date_rptd": None,
        "address": LONG_ADDRESS,
    }
    rows = [
        listing(dr_no, status_desc="UNK" if dr_no % 50 else "Juv Other", **old_case)
        for dr_no in range(LISTINGS)
    ]
    shuffle_sizes = []
    original_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, path, *mode):
        if "/_plans/" in path and path.endswith("/incidents"):
            shuffle_sizes.append(shuffled_bytes(writer._df))
        original_parquet(writer, path, *mode)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD):
        cases_df = purge_juvenile_cases(
            spark, make_data_dir(tmp_path, incidents_2010s=rows)
        )
    assert_rows(
        cases_df,
        [
            (str(dr_no), dr_no % 50 == 0, int(dr_no % 50 > 0), 0)
            for dr_no in range(LISTINGS)
        ],
    )
    assert 0 < sum(shuffle_sizes) < LISTINGS * len(LONG_ADDRESS) / 4


def test_reconcile_extracts_does_not_shuffle_reports_without_duplicates(
    spark, tmp_path
):
    earlier = [listing(dr_no, address=LONG_ADDRESS) for dr_no in range(LISTINGS)]
    later = [{**row, "vict_age": None} for row in earlier[::50]]
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD):
        result_df = reconcile_extracts(
            spark,
            make_data_dir(tmp_path, incidents_2010s=earlier, incidents_2020s=later),
        )
        assert 0 < shuffled_bytes(result_df) < LISTINGS * len(LONG_ADDRESS) / 4
        assert_rows(result_df, [(row["dr_no"], 1, 1, 2, "vict_age") for row in later])
