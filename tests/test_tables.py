"""Tests for table job outputs, failure recovery and idempotency."""

import csv
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from blotter.plans.income.per_person import income_per_person, income_per_person_parquet
from blotter.plans.timing.register import incident_register
from blotter.session import temporary_settings
from blotter.sources import files
from blotter.sources.catalog import (
    EARLIER_EXTRACT,
    INCIDENT_COLUMNS,
    INCIDENT_HEADERS,
    LATER_EXTRACT,
)
from blotter.sources.readers import MissingColumnError, read_table
from blotter.tables import retention
from blotter.tables.case_statuses import apply_status_updates
from blotter.tables.cleaning import typed_incidents, validate_incidents
from blotter.tables.closure_summary import (
    add_extract,
    closure_summary_table,
    refresh_closure_summary,
)
from blotter.tables.conversion import ingest_to_parquet
from blotter.tables.current_reports import (
    current_reports_table,
    merge_extract,
    merge_extracts,
)
from blotter.tables.deliveries import load_incident_csv, salvage_csv_files
from blotter.tables.export import export_incidents_csv
from blotter.tables.full_run import REPORTS, run_all_reports
from blotter.tables.incident_mart import build_incident_mart, dimension_table
from blotter.tables.zone_master import build_zone_master
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    make_data_dir,
    expected_result,
    final_plan,
    listing,
    query_views,
    write_raw_files,
    to_tuples,
    write_raw_csv,
    write_table,
    read_output_metrics,
)


def modification_times(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}


def test_ingest_preserves_values_and_is_idempotent(spark, raw_dir, tmp_path):
    for _ in range(2):
        totals_df = ingest_to_parquet(spark, raw_dir, output_dir=str(tmp_path))
    for extract in (EARLIER_EXTRACT, LATER_EXTRACT):
        stored = pq.read_table(
            tmp_path / f"{extract.name}.parquet",
            columns=list(INCIDENT_HEADERS.values()),
        )
        assert_rows(
            stored,
            [
                tuple(value or None for value in row.values())
                for row in generate_edge_case_tables(1)[extract.name]
            ],
        )
    mo_codes = to_tuples(
        pq.read_table(
            tmp_path / "mo_code_lines.parquet", columns=["MO_code", "Description"]
        )
    )
    assert {
        ("", None),
        ("0400", None),
        ("0800", ""),
        ("0500", " Rode a scooter "),
    } < set(mo_codes)

    expected = []
    for dataset in tmp_path.glob("*.parquet"):
        for column, values in pq.read_table(dataset).to_pydict().items():
            non_null = [value for value in values if value is not None]
            expected.append(
                (
                    dataset.stem,
                    column,
                    len(values),
                    len(non_null),
                    len(set(non_null)),
                    sum(map(len, non_null)),
                )
            )
    assert len(expected) == 38
    assert_rows(totals_df, expected)
    assert_rows(
        income_per_person_parquet(spark, str(tmp_path)),
        to_tuples(income_per_person(spark, raw_dir)),
    )


@pytest.mark.parametrize("job", [ingest_to_parquet, run_all_reports])
def test_wide_source_is_converted_once_with_jit_method_size_limit(
    spark, tmp_path, monkeypatch, job
):
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    original_write = DataFrameWriter.parquet

    def record_limit_and_write(writer, path, *options):
        if path.endswith("incidents_2010s.parquet"):
            limits.append(spark.conf.get(method_limit_key))
        original_write(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    rows = [
        listing(1, address=address)
        for address in (None, None, "", " ", '"', 'CAFÉ, "OLD"')
    ]
    rows.append(dict.fromkeys(INCIDENT_COLUMNS))
    raw_dir = write_raw_files(
        tmp_path / "raw",
        dict.fromkeys(generate_edge_case_tables(1), []) | {EARLIER_EXTRACT.name: rows},
    )
    with (tmp_path / "raw/incidents_2010s.csv").open("a") as file:
        # Synthetic malformed line with missing fields and unescaped quotes.
        print('007,5" nail,"a"b,""', file=file)
    job(spark, raw_dir, output_dir=str(tmp_path / "out"))

    assert limits == ["8000"] and spark.conf.get(method_limit_key, None) is None
    (dataset,) = (tmp_path / "out").rglob("incidents_2010s.parquet")
    expected = [tuple(value or None for value in row.values()) for row in rows]
    assert_rows(
        pq.read_table(dataset), [*expected, ("007", '5" nail', "ab", *[None] * 9)]
    )


def test_interrupted_run_resumes_without_rewriting_completed_outputs(
    spark, raw_dir, tmp_path
):
    run_kwargs = {"output_dir": str(tmp_path), "run_id": "1"}
    run_dir = tmp_path / "all_reports_1"
    assert (
        run_all_reports(
            spark, raw_dir, stop_after="closure_top_areas", **run_kwargs
        ).count()
        == 8
    )
    completed_mtimes = modification_times(run_dir)
    (run_dir / "income_per_person.parquet").mkdir()
    (run_dir / "income_per_person.parquet/part-00000.parquet").write_text(
        "half a file, made up for the test"
    )

    inventory = to_tuples(run_all_reports(spark, raw_dir, **run_kwargs))
    assert completed_mtimes.items() < modification_times(run_dir).items()
    assert {name for name, _, attempt in inventory if attempt != 1} == {
        "income_per_person",
        "weapon_incident_distance",
    }
    assert Counter(attempt for *_, attempt in inventory) == {1: 8, 2: 2}
    for name, row_count, _ in inventory:
        stored = pq.read_table(run_dir / f"{name}.parquet")
        assert len(stored) == row_count
        if name in REPORTS:
            assert_rows(REPORTS[name](spark, str(run_dir)), to_tuples(stored))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            listing(1),
            listing(1),
            dict.fromkeys(INCIDENT_COLUMNS),
            listing(2, address="two\nlines"),
        ],
    ],
)
def test_run_returns_row_counts_without_scanning_outputs(spark, tmp_path, rows):
    raw_dir = write_raw_files(
        tmp_path / "raw",
        dict.fromkeys(generate_edge_case_tables(1), []) | {LATER_EXTRACT.name: rows},
    )
    inventory_df = run_all_reports(spark, raw_dir, output_dir=str(tmp_path), run_id="1")
    assert "FileScan" not in final_plan(inventory_df)
    row_counts = {
        output.stem: len(pq.read_table(output))
        for output in tmp_path.glob("all_reports_1/*.parquet")
    }
    assert len(row_counts) == 10 and row_counts[LATER_EXTRACT.name] == len(rows)
    assert_rows(
        inventory_df, [(name, row_count, 1) for name, row_count in row_counts.items()]
    )


def test_run_resumes_from_markers_without_row_counts(spark, tmp_path):
    raw_dir = write_raw_files(
        tmp_path / "raw", dict.fromkeys(generate_edge_case_tables(1), [])
    )
    write_table(
        tmp_path / "all_reports_1/incidents_2020s.parquet",
        LATER_EXTRACT,
        [listing(1), listing(1)],
    )
    files.create_marker(spark, f"{tmp_path}/all_reports_1/_finished/incidents_2020s.1")
    inventory_df = run_all_reports(
        spark,
        raw_dir,
        output_dir=str(tmp_path),
        run_id="1",
        stop_after="victim_age_bands",
    )
    assert {("incidents_2020s", 2, 1), ("incidents_2010s", 0, 2)} < set(
        to_tuples(inventory_df)
    )


@pytest.mark.parametrize("job", [run_all_reports, validate_incidents])
def test_missing_column_is_reported_before_any_write(spark, tmp_path, job):
    raw_dir = write_raw_files(tmp_path / "raw", generate_edge_case_tables(1))
    columns_without_status = [
        column for column in INCIDENT_COLUMNS if column != "status_desc"
    ]
    write_raw_csv(
        tmp_path / "raw/incidents_2020s.csv",
        LATER_EXTRACT,
        [listing(1)],
        columns_without_status,
    )
    with pytest.raises(MissingColumnError, match="incidents_2020s lacks Status Desc"):
        job(spark, raw_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_load_numbers_lines_across_splits_and_is_idempotent(spark, tmp_path):
    lines = [
        row
        for row in generate_edge_case_tables(1)["incident_csv_lines"]
        if row[0] != "no_header.csv"
    ]
    (tmp_path / "deliveries").mkdir()
    for file_name, _, line in lines:
        with (tmp_path / "deliveries" / file_name).open(
            "a", encoding="utf-8", newline="\r\n"
        ) as file:
            print(line, file=file)
    table_dir = make_data_dir(tmp_path / "table", incident_csv_lines=lines)
    expected = expected_result(table_dir, "load_incident_csv")
    with temporary_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        load_incident_csv(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert_same_table(
        load_incident_csv(spark, table_dir, output_dir=str(tmp_path / "out")), expected
    )
    rejected = to_tuples(
        pq.read_table(tmp_path / "out/rejected_lines").drop_columns("load_id")
    )
    assert {row[:3] for row in rejected} < set(lines)
    assert len({reason for *_, reason in rejected}) == 6


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    failures = to_tuples(
        validate_incidents(spark, awkward_dir, output_dir=str(tmp_path))
    )
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{kind}_incidents")
        for kind in ("clean", "quarantined")
    )
    assert_rows(
        clean_df.union(quarantined_df.drop("failed_rules")),
        query_views(awkward_dir, "FROM listings"),
    )
    failures_by_rule = Counter(
        rule for *_, rules in failures for rule in rules.split(",")
    )
    assert read_output_metrics(tmp_path / "rule_failures") == failures_by_rule


def test_typed_incidents_overwrites_all_year_partitions(spark, awkward_dir, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data", incidents_2020s=[listing(1), listing(2, date_occ="unknown")]
    )
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        typed_incidents(spark, awkward_dir, output_dir=str(tmp_path))
        typed_df = typed_incidents(spark, data_dir, output_dir=str(tmp_path))
    assert_rows(typed_df.select("dr_no", "year"), [("1", 2021), ("2", None)])
    assert len(list(tmp_path.glob("typed_incidents/year=*"))) == 2


def test_export_writes_standard_csv_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        export_incidents_csv(spark, awkward_dir, output_dir=str(tmp_path))
    exported = []
    for path in tmp_path.glob("incidents_csv/export_year=*/part-*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == list(INCIDENT_HEADERS.values())
        exported += [
            (path.parent.name.split("=")[1], *[value or None for value in record])
            for record in records
        ]
    assert_rows(expected_result(awkward_dir, "export_incidents_csv"), exported)


def test_merge_interrupted_before_commit_can_be_retried(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table = current_reports_table(spark, str(tmp_path))
    merge_extract(
        table, read_table(spark, awkward_dir, EARLIER_EXTRACT), EARLIER_EXTRACT.name
    )
    rows_before = to_tuples(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_commit)
        merge_extracts(spark, awkward_dir, output_dir=str(tmp_path))
    assert_rows(table.read(), rows_before)

    expected = expected_result(awkward_dir, "merge_extracts")
    assert_same_table(
        merge_extracts(spark, awkward_dir, output_dir=str(tmp_path)), expected
    )
    expected_on_rerun = [
        (*row, "kept" if action == "kept" else "unchanged")
        for *row, action in to_tuples(expected)
    ]
    assert_rows(
        merge_extracts(spark, awkward_dir, output_dir=str(tmp_path)), expected_on_rerun
    )


def test_status_loads_are_idempotent_and_independent_of_cutoffs(
    spark, awkward_dir, tmp_path
):
    for cutoffs in (["2021-04-01", "2020-03-15 12:00:00"], []):
        cases_df = apply_status_updates(
            spark, awkward_dir, output_dir=str(tmp_path), cutoffs=cutoffs
        )
        assert_same_table(
            cases_df, expected_result(awkward_dir, "apply_status_updates")
        )
    unmatched = query_views(
        awkward_dir,
        "SELECT * EXCLUDE closed FROM updates ANTI JOIN listings USING (dr_no)",
    )
    assert_rows(
        pq.read_table(tmp_path / "unknown_report_updates").drop_columns("load_id"),
        unmatched,
    )


def test_summary_refreshes_incrementally_without_earlier_extract(spark, tmp_path):
    earlier = [
        listing(1, date_occ=f"1/1/{year} 1:00:00 AM", status_desc="Juv Other")
        for year in (2018, 2019)
    ]
    later = [listing(2, date_occ=f"1/1/{year} 1:00:00 AM") for year in (2019, 2020)]
    table = closure_summary_table(spark, str(tmp_path))
    earlier_df = read_table(
        spark,
        make_data_dir(tmp_path / "then", incidents_2010s=earlier),
        EARLIER_EXTRACT,
    )
    for _ in range(2):
        add_extract(table, earlier_df, EARLIER_EXTRACT.name)
    mtimes_before = modification_times(tmp_path)

    write_table(tmp_path / "now/incidents_2020s.parquet", LATER_EXTRACT, later)
    expected = [
        (2018, "Harbour", 1, 1, 100.0, 0),
        (2019, "Harbour", 2, 1, 50.0, 1),
        (2020, "Harbour", 1, 0, 0.0, 1),
    ]
    for _ in range(2):
        assert_rows(
            refresh_closure_summary(
                spark, str(tmp_path / "now"), output_dir=str(tmp_path)
            ),
            expected,
        )
    changed_files = modification_times(tmp_path).items() - mtimes_before.items()
    assert {file.parent.name for file, _ in changed_files} == {"year=2019", "year=2020"}


def test_register_positions_are_consecutive_in_file_name_order(
    spark, as_if_large, awkward_dir, tmp_path
):
    report_count = incident_register(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).count()
    parts = [
        pq.read_table(file)["position"].to_pylist()
        for file in sorted(tmp_path.glob("incident_register/part-*"))
    ]
    assert len(parts) > 1
    assert sum(parts, []) == list(range(1, report_count + 1))


def test_partitioned_write_produces_one_file_per_year_regardless_of_input_splits(
    spark, tmp_path
):
    for extract in (EARLIER_EXTRACT, LATER_EXTRACT):
        for part in range(4):
            write_table(
                tmp_path / f"{extract.name}.parquet/{part}.parquet",
                extract,
                [listing(part)],
            )
    assert len(typed_incidents(spark, str(tmp_path)).inputFiles()) == 1


def test_malformed_csv_files_are_recovered_line_by_line(spark, tmp_path):
    # These malformed files are synthetic test data.
    file_contents = {
        "a +1.csv": '\N{BYTE ORDER MARK}" lat ",desk,DR_NO,LAT\r\n1,x,"open, still\r\n2,x,5" nail,9,9\n \n""\n\t',
        "b.csv": '\n  \nDR_NO,Address\n7,"say ""hi"""\n7,"say ""hi"""\nDR_NO,Address\n',
        "only header.csv": "DR_NO\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        recovered_df = salvage_csv_files(
            spark, str(tmp_path), paths=[str(tmp_path / name) for name in file_contents]
        )
    rows_a = [
        ("open, still", "1", None),
        ('5" nail', "2", None),
        (None, None, None),
        (None, "\t", None),
    ]
    rows_b = [
        ("7", None, 'say "hi"'),
        ("7", None, 'say "hi"'),
        ("DR_NO", None, "Address"),
    ]
    expected = [
        *(("a +1.csv", *row) for row in rows_a),
        *(("b.csv", *row) for row in rows_b),
    ]
    assert recovered_df.columns == ["file_name", *INCIDENT_COLUMNS]
    assert_rows(recovered_df.select("file_name", "dr_no", "lat", "address"), expected)


def test_zone_keys_are_normalised_or_quarantined(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        zip_income=[
            ("901-0056", "old", "$1,500"),
            ("00901-0056", "new", "-$9,000"),
            ("901-56", "x", "$1"),
        ],
        zip_census=[
            ("00901-0056 ", "12", None, None, "2,5"),
            ("7", "0", None, None, "2.5"),
            (None, "1", *[None] * 3),
        ],
        block_zips=[
            ("34", "-118", "7"),
            ("34.0", "-118", "7"),
            ("0", "0", "00007"),
            ("35", "1", "123456"),
        ],
    )
    master_df = build_zone_master(spark, data_dir, output_dir=str(tmp_path))
    assert_rows(
        master_df,
        [
            ("00901-0056", "NEW", 12, None, 1500.0, 0, 2),
            ("00007", None, None, 2.5, None, 1, 3),
        ],
    )
    assert dict(to_tuples(pq.read_table(tmp_path / "zone_crosswalk"))) == {
        **dict.fromkeys(["901-0056", "00901-0056", "00901-0056 "], "00901-0056"),
        **dict.fromkeys(["7", "00007"], "00007"),
    }
    quarantine = pq.read_table(
        tmp_path / "quarantined_zones", columns=["source", "raw_key"]
    )
    assert_rows(
        quarantine,
        [("zip_income", "901-56"), ("zip_census", None), ("block_zips", "123456")],
    )


def test_mart_retry_preserves_surrogate_keys_and_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    earlier = [
        listing(1, area_name="Old  Town "),
        listing(2, area_name=None, date_occ="?", status_desc="Juv Other"),
    ]
    later = [
        listing(3, area_name="old town"),
        listing(4, area_name=" "),
        *[listing(5, area_name="Fen")] * 2,
    ]
    data_dir = make_data_dir(
        tmp_path / "then", incidents_2010s=earlier, incidents_2020s=later
    )
    original_create_marker = files.create_marker

    def fail_on_final_marker(session, path):
        if path.endswith("_loaded/incidents_2020s"):
            raise InterruptedError
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", fail_on_final_marker)
        build_incident_mart(spark, data_dir, output_dir=str(tmp_path))
    write_table(tmp_path / "now/incidents_2020s.parquet", LATER_EXTRACT, later)
    facts_df = build_incident_mart(
        spark, str(tmp_path / "now"), output_dir=str(tmp_path)
    )

    areas = {1: None, 2: "OLD TOWN", 3: "FEN"}
    assert_rows(
        dimension_table(spark, f"{tmp_path}/incident_mart", "area").read(),
        areas.items(),
    )
    day = date(2021, 3, 1)
    other_dimensions = (1, "THEFT", 1, "STREET", 1, "100 MAIN ST")
    expected = [
        ("incidents_2010s", "1", day, False, 2),
        ("incidents_2010s", "2", None, True, 1),
    ]
    expected += [
        ("incidents_2020s", dr_no, day, False, key)
        for dr_no, key in zip("3455", (2, 1, 3, 3))
    ]
    assert_rows(
        facts_df, [(*row, areas[row[-1]], *other_dimensions) for row in expected]
    )


def test_interrupted_purge_resumes_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_incident(dr_no, year, status="UNK"):
        return listing(
            dr_no, date_occ=f"1/1/{year} 1:00:00 AM", date_rptd=None, status_desc=status
        )

    rows = [
        make_incident("old", 2015),
        make_incident("old", "?"),
        make_incident("adult", 2015),
        make_incident("undated", "?", "Juv Other"),
    ]
    rows += [
        make_incident("active", 2016, "Juv Other"),
        make_incident("alone", 2017, "Juv Arrest"),
    ]
    update_times = {
        ("old", "Juv Arrest"): datetime(2020, 12, 31, 23, 59, 59),
        ("active", "UNK"): datetime(2021, 1, 1),
    }
    updates = [
        (n, *entry, time, time) for n, (entry, time) in enumerate(update_times.items())
    ]
    data_dir = make_data_dir(
        tmp_path / "data", incidents_2010s=rows, status_updates=updates * 2
    )
    archive_dir = tmp_path / "case_archive"
    original_write = retention.write_parquet

    def fail_on_2015_partition(df, path, *partition_by):
        if path.endswith("year=2015"):
            original_write(df.limit(0), path)
            raise InterruptedError
        return original_write(df, path, *partition_by)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "write_parquet", fail_on_2015_partition)
        retention.purge_juvenile_cases(spark, data_dir, output_dir=str(tmp_path))
    unaffected_mtimes = modification_times(
        archive_dir / "incidents/year=2016"
    ) | modification_times(archive_dir / "updates/year=2021")

    purged = [("old", True, 0, 0), ("alone", True, 0, 0)]
    retained = [("adult", False, 1, 0), ("undated", False, 1, 0)]
    for _ in range(2):
        cases_df = retention.purge_juvenile_cases(
            spark, data_dir, output_dir=str(tmp_path)
        )
        assert_rows(cases_df, [*purged, *retained, ("active", False, 1, 2)])
    assert (
        len(unaffected_mtimes) == 2
        and unaffected_mtimes.items() < modification_times(archive_dir).items()
    )
    assert_rows(
        pq.read_table(archive_dir / "erased_cases").drop_columns("load_id"),
        [("old", 2, 2), ("alone", 1, 0)],
    )
