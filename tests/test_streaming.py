"""Test that streaming matches batch results regardless of micro-batch boundaries, restarts and crashes."""

import re
import time
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from blotter.sources.catalog import (
    DICTIONARY_LINES,
    EXTRACTS,
    LATER_EXTRACT,
    STATIONS,
    STATUS_UPDATES,
)
from blotter.streaming.runtime import deduplicate_stream
from blotter.streaming.stalls import stream_stalled_cases
from tests.support import (
    assert_rows,
    final_plan,
    to_tuples,
    write_table,
)


def test_stall_is_triggered_by_updates_to_other_cases_and_retracted_by_late_update(
    spark, tmp_path
):
    def day(offset):
        return datetime(2021, 1, 1) + timedelta(days=offset)

    first_update = (1, "a", "UNK", day(0))
    batches = [
        ([first_update, (2, "b", "Juv Other", day(90))], []),
        ([(3, "b", "Juv Other", day(200))], [(*first_update, None)]),
        (
            [(4, "a", "UNK", day(10)), (5, "a", "Juv Other", day(150)), first_update],
            [(4, "a", "UNK", day(10), day(150))],
        ),
    ]
    for batch_id, (updates, expected_stalls) in enumerate(batches):
        rows = [(*update, day(300)) for update in updates]
        write_table(
            tmp_path / f"status_updates.parquet/{batch_id}.parquet",
            STATUS_UPDATES,
            rows,
        )
        assert_rows(
            stream_stalled_cases(spark, str(tmp_path), output_dir=str(tmp_path)),
            expected_stalls,
        )


def test_deduplicate_stream_salts_hot_key_without_python_udfs(spark):
    duplicates_df = spark.range(0, 1_000, numPartitions=4).select(
        lit("same").alias("a"), (col("id") < 0).alias("b")
    )
    plan = final_plan(deduplicate_stream(duplicates_df))
    assert re.search(r"hashpartitioning\(_digest#\d+, _lane#", plan) and not re.search(
        "Python|Arrow", plan
    )
    assert_rows(deduplicate_stream(duplicates_df), [("same", False)])
