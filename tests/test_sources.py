"""Test raw file readers, the work directory and keyed tables."""

import re
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from blotter.functions.csv_lines import (
    is_blank,
    parse_field_lenient,
    split_fields_lenient,
    split_records,
)
from blotter.jobs import JOBS
from blotter.session import temporary_settings
from blotter.sources import csv_files, workspace
from blotter.sources.catalog import EXTRACTS, INCOME
from blotter.sources.csv_files import OPEN_QUOTE_RULES, read_csv
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.readers import DataFolder, MissingColumnError, read_table
from blotter.sources.writers import append_new
from blotter.tables.conversion import convert_source
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    make_data_dir,
    expected_result,
    final_plan,
    write_raw_files,
    to_tuples,
    write_raw_csv,
)

# Raw CSV lines and their expected parsed rows. The malformed records are synthetic.
ONE_LINE_RECORDS = [
    ("   \n\n", None),
    ("1,line feed,a\n", ("1", "line feed", "a")),
    ("2,both,b\r\n", ("2", "both", "b")),
    ("3,carriage return,c\r", ("3", "carriage return", "c")),
    ('4,5" KNIFE,d\n', ("4", '5" KNIFE', "d")),
    ('5,"Old ""Town"", East",""\n', ("5", 'Old "Town", East', None)),
    ("#6, short \n", ("#6", " short ", None)),
    ("id,note,last\n", ("id", "note", "last")),
]
UNCLOSED_QUOTE = ('7,"never closed,e\n', ("7", "never closed,e", None))
MULTILINE_RECORD = (
    '8,"two\r\n\n \nlines,",",\n""more"""\n',
    ("8", "two\r\n\n \nlines,", ',\n"more"'),
)


@pytest.fixture(scope="module")
def as_csv_holds_them(tmp_path_factory):
    """Write the edge-case tables with empty strings replaced by null, the only distinction that CSV loses."""

    def nullify_empty_strings(row):
        return [
            None if value == "" else value
            for value in (row.values() if isinstance(row, dict) else row)
        ]

    tables = generate_edge_case_tables(seed=1)
    normalised = {
        name: [nullify_empty_strings(row) for row in rows]
        for name, rows in tables.items()
        if "lines" not in name
    }
    return make_data_dir(tmp_path_factory.mktemp("emptied"), **{**tables, **normalised})


@pytest.mark.parametrize(
    "job",
    [
        "victim_age_bands",
        "victim_age_bands_expr",
        "victim_age_bands_udf",
        "closure_top_areas",
        "closure_top_areas_rounded",
        "closure_top_areas_sql",
        "income_per_person",
        "income_per_person_cents",
        "weapon_incident_distance",
    ],
)
def test_reports_run_on_raw_files(spark, tmp_path, as_csv_holds_them, job):
    tables = generate_edge_case_tables(seed=1)
    for row in (row for extract in EXTRACTS for row in tables[extract.name]):
        row |= {
            name: re.sub("[\r\n]", " ", value) for name, value in row.items() if value
        }
    raw_dir = write_raw_files(tmp_path, tables)
    assert_same_table(
        JOBS[job](spark, raw_dir), expected_result(as_csv_holds_them, job)
    )


def test_report_runs_on_raw_files_with_multiline_values(
    spark, raw_dir, as_csv_holds_them
):
    multiline_folder = DataFolder(raw_dir, open_quotes="span_lines")
    job = "closure_top_areas"
    assert_same_table(
        JOBS[job](spark, multiline_folder), expected_result(as_csv_holds_them, job)
    )


def test_headers_are_case_insensitive_and_only_selected_columns_are_required(
    spark, tmp_path
):
    (tmp_path / "zip_income.csv").write_text(
        "\N{BYTE ORDER MARK}ZIP CODE ,Note.1,community\n007,x, Old \n", "utf-8"
    )
    assert to_tuples(
        read_table(spark, str(tmp_path), INCOME, "community", "zip_code")
    ) == [(" Old ", "007")]
    with pytest.raises(
        MissingColumnError, match="zip_income lacks Estimated Median Income"
    ):
        read_table(spark, str(tmp_path), INCOME)


def write_csv_file(folder, records):
    (folder / "a file.csv").write_bytes(
        ("id,note,last\n" + "".join(line for line, _ in records)).encode()
    )
    return str(folder / "a file.csv"), [row for _, row in records if row]


@pytest.mark.parametrize("split_size", ["1k", "128m"])
@pytest.mark.parametrize(
    ("open_quotes", "more"),
    [
        ("refuse", []),
        ("end_with_line", [UNCLOSED_QUOTE]),
        ("span_lines", [UNCLOSED_QUOTE, MULTILINE_RECORD, UNCLOSED_QUOTE]),
    ],
)
def test_read_csv_is_independent_of_split_size(
    spark, tmp_path, open_quotes, more, split_size
):
    path, expected = write_csv_file(tmp_path, (ONE_LINE_RECORDS + more) * 40)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert_rows(read_csv(spark, path, open_quotes), expected)


def test_well_formed_csv_round_trips_across_block_boundaries(spark, tmp_path):
    rng, tokens = Random(1), ['"', '"', ",", "\n", "\r\n", "\r", " ", "a", "\\", "#"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(9_000)
    ]
    write_raw_csv(tmp_path / "zones.csv", INCOME, rows)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        assert_rows(read_csv(spark, str(tmp_path / "zones.csv"), "span_lines"), rows)


def test_multiline_values_have_no_line_limit(spark, tmp_path):
    value = 'a,""b"",c\n' * 35_000
    simple_records = [ONE_LINE_RECORDS[1]] * 25_000
    long_record = (f'9,"{value}","{value}"\n', ("9", *[value.replace('""', '"')] * 2))
    path, expected = write_csv_file(
        tmp_path,
        [
            UNCLOSED_QUOTE,
            *simple_records,
            long_record,
            MULTILINE_RECORD,
            UNCLOSED_QUOTE,
            *simple_records,
        ],
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        actual = to_tuples(read_csv(spark, path, "span_lines"))
    assert len(actual) == len(expected)
    assert Counter(actual) == Counter(expected)


def test_malformed_csv_parsing_is_independent_of_block_size(
    spark, tmp_path, monkeypatch, as_if_large
):
    # The malformed input is synthetic.
    text = "".join(
        Random(1).choices(
            ['"', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "a"], k=20_000
        )
    )
    path, _ = write_csv_file(tmp_path, [(text, None)])
    records_df = spark.range(1).select(
        explode(split_records(lit(text), lit(3))).alias("line")
    )
    fields = [
        parse_field_lenient(get(split_fields_lenient("line"), index))
        for index in range(3)
    ]
    monkeypatch.setattr(csv_files, "_BLOCK_LINES", 2)
    assert_rows(
        read_csv(spark, path, "span_lines"),
        to_tuples(records_df.filter(~is_blank("line")).select(fields)),
    )


def test_large_file_with_stray_quotes_is_split_and_scanned_once(spark, tmp_path):
    path, _ = write_csv_file(tmp_path, ONE_LINE_RECORDS * 40)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_csv(spark, path)
        assert len(set(to_tuples(df.select(spark_partition_id())))) > 3
        assert re.findall("FileScan|Exchange", final_plan(df)) == ["FileScan"]


@pytest.mark.parametrize("record", [UNCLOSED_QUOTE, MULTILINE_RECORD])
def test_unclosed_quote_raises_with_file_name_by_default(spark, tmp_path, record):
    with pytest.raises(
        PySparkException, match="file.csv is open at the end of its line"
    ):
        read_csv(spark, write_csv_file(tmp_path, [record])[0]).collect()


@pytest.mark.parametrize(
    "records",
    [
        [],
        ONE_LINE_RECORDS,
        [UNCLOSED_QUOTE, *ONE_LINE_RECORDS[:4] * 300, MULTILINE_RECORD],
    ],
)
def test_convert_source_detects_multiline_values(spark, tmp_path, records):
    path, expected = write_csv_file(tmp_path, records)
    assert_rows(
        convert_source(
            spark, DataFolder(paths={"zip_income": path}), INCOME, str(tmp_path)
        ),
        expected,
    )


def test_data_folder_rejects_path_for_unknown_source():
    with pytest.raises(ValueError, match="no source called incomes"):
        DataFolder(paths={"incomes": "a.csv"})


@pytest.mark.parametrize("open_quotes", OPEN_QUOTE_RULES)
def test_read_table_rejects_csv_files_with_mismatched_headers(
    spark, tmp_path, open_quotes
):
    write_raw_csv(tmp_path / "zip_income.csv/a.csv", INCOME, [("1", "Old", "$1")])
    write_raw_csv(
        tmp_path / "zip_income.csv/b.csv",
        INCOME,
        [("2", "New", "$2")],
        INCOME.columns[::-1],
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(
            spark, DataFolder(str(tmp_path), open_quotes=open_quotes), INCOME
        ).collect()


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize_to_parquet(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert_rows(
        workspace.materialize_loop_state(spark.range(3), local_up_to=2),
        [(0,), (1,), (2,)],
    )


def test_get_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_work_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_append_ignores_uncommitted_files_from_aborted_write(spark, tmp_path):
    # Staging directories that hold completed task output until the job commits.
    for staging_dir in ("_temporary", "load_id=killed/_temporary"):
        spark.range(3).write.parquet(f"{tmp_path}/{staging_dir}/0/task_1_0000_m_000000")
    assert_rows(append_new(spark.range(2), str(tmp_path), ["id"]), [(0,), (1,)])
    assert_rows(
        append_new(spark.range(1, 4), str(tmp_path), ["id"]), [(0,), (1,), (2,), (3,)]
    )


def test_upserts_replace_by_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, load int", key=["id"], compact_after=3
    )
    assert table.read().isEmpty()
    expected = {}
    for load in range(5):
        table.upsert(
            spark.range(load, load + 3).withColumn("load", lit(load)), f"load-{load}"
        )
        expected |= dict.fromkeys(range(load, load + 3), load)
        assert_rows(table.read(), expected.items())
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_folders) == 2
    assert len(table.superseded_folders()) == 4
    assert active_folders.isdisjoint(
        Path(folder).name for folder in table.superseded_folders()
    )


def test_repeated_upserts_do_not_rewrite_unchanged_partition(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "year bigint, load int",
        key=["year"],
        partition_by=["year"],
    )
    for load in range(30):
        years_df = spark.range(2020 if load else 2019, 2021, numPartitions=1)
        table.upsert(
            years_df.select(col("id").alias("year"), lit(load).alias("load")),
            f"load-{load}",
        )
    assert_rows(table.read(), [(2019, 0), (2020, 29)])
    assert len(list(tmp_path.glob("*/year=2019"))) == 1
    assert len(table.read().inputFiles()) < 10
    assert len(set(table.load_names())) == 30


def test_small_upserts_keep_large_snapshot_and_expire_only_loads_from_same_writer(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, load int",
            ["id"],
            compact_after=3,
            expire_after_s=0,
        )

    previous_writer = open_table()
    current_writer = open_table()
    for load in range(10):
        df = spark.range(
            load, load + 2 if load else 20_000, numPartitions=1
        ).withColumn("load", lit(load))
        (previous_writer if load < 2 else current_writer).upsert(df, f"load-{load}")
    assert_rows(
        current_writer.read().filter("id < 12"),
        [*zip(range(10), range(10)), (10, 9), (11, 0)],
    )
    assert [Path(folder).name for folder in current_writer.superseded_folders()] == [
        "0000000002.changes.load-1"
    ]
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 1
    assert len(list(tmp_path.glob("0*"))) == len(current_writer.load_names()) <= 4


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, note string", key=["id"])
    table.upsert(spark.range(2).withColumn("note", lit("old")), "first")
    failing_expr = when(col("id") < 3, "half").otherwise(raise_error(lit("stopped")))
    with pytest.raises(PySparkException):
        table.upsert(spark.range(4).withColumn("note", failing_expr), "second")
    assert table.load_names() == ["first"]
    assert_rows(table.read(), [(0, "old"), (1, "old")])
    table.upsert(spark.range(1, 3).withColumn("note", lit("new")), "second")
    assert_rows(table.read(), [(0, "old"), (1, "new"), (2, "new")])
