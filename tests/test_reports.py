"""Test the main reports, including their file and log output, against hand-calculated results."""

import json
import logging

import pytest
from pyspark.errors import AnalysisException

from blotter.plans.closure.top_areas import (
    closure_top_areas,
    closure_top_areas_rounded,
    closure_top_areas_sql,
)
from blotter.plans.income.per_person import (
    income_per_person,
    income_per_person_cents,
    top_income_lines,
)
from blotter.plans.sql_views import adhoc_sql
from blotter.plans.stations.distance import weapon_incident_distance
from blotter.plans.victims.age_bands import (
    victim_age_bands,
    victim_age_bands_expr,
    victim_age_bands_udf,
)
from tests.support import (
    assert_rows,
    make_data_dir,
    listing,
    to_tuples,
    read_output_lines,
)

CHILDREN = "Παιδιά"
YOUNG_ADULTS = "Νεαροί ενήλικοι"
ADULTS = "Ενήλικοι"
ELDERLY = "Ηλικιωμένοι"


@pytest.fixture
def reported(caplog):
    caplog.set_level(logging.INFO, "blotter.sources.writers")
    return lambda: [
        record.getMessage()
        for record in caplog.records
        if record.name == "blotter.sources.writers"
    ]


@pytest.fixture
def assaults(tmp_path):
    ages = ["-1", "0", "17", "18", "24", "25", "65", "n/a", "34.0", None]
    rows = [
        listing(n, crm_cd_desc="Aggravated Assault, knife", vict_age=age)
        for n, age in enumerate(ages)
    ]
    return make_data_dir(
        tmp_path,
        incidents_2010s=rows,
        incidents_2020s=[listing(99), listing(98, crm_cd_desc=None)],
    )


@pytest.fixture
def closures(tmp_path):
    case_counts = {
        ("Drovers' End", 2020): (23, 160),
        ("Fen", 2020): (0, 4),
        (None, 2020): (1, 1),
    }
    case_counts |= {
        ("A", 2021): (3_333, 10_000),
        ("B", 2021): (1, 3),
        ("C", 2021): (1, 4),
        ("D", 2021): (2, 8),
    }
    rows = [
        listing(
            n,
            area_name=area,
            date_occ=f"1/1/{year} 1:00:00 AM",
            status_desc="Juv Other" if n < closed else None,
        )
        for (area, year), (closed, total) in case_counts.items()
        for n in range(total)
    ]
    return make_data_dir(tmp_path / "data", incidents_2020s=rows)


def test_age_bands_drop_invalid_ages(spark, assaults, reported):
    assert to_tuples(victim_age_bands(spark, assaults)) == [
        (CHILDREN, 3),
        (YOUNG_ADULTS, 2),
        (ADULTS, 1),
        (ELDERLY, 1),
    ]
    assert reported() == [
        f"{CHILDREN}: 3",
        f"{YOUNG_ADULTS}: 2",
        f"{ADULTS}: 1",
        f"{ELDERLY}: 1",
    ]


def test_age_bands_expr_classifies_18_and_invalid_ages_as_children(spark, assaults):
    assert to_tuples(victim_age_bands_expr(spark, assaults, labels="cyae")) == [
        ("c", 6),
        ("a", 1),
        ("e", 1),
        ("y", 1),
    ]


def test_age_bands_udf_returns_null_group_when_rule_raises(spark, assaults):
    bands_df = victim_age_bands_udf(
        spark, assaults, rule=lambda age: int(age) // 20, result_type="int"
    )
    assert bands_df.dtypes == [("age_group", "int"), ("victims", "bigint")]
    assert to_tuples(bands_df) == [(0, 3), (1, 2), (None, 2), (-1, 1), (3, 1)]


def test_age_bands_udf_returns_null_group_on_overflow_or_type_mismatch(spark, tmp_path):
    rows = [
        listing(n, vict_age=age)
        for n, age in enumerate(["34", "99999999999", "9" * 30, "3.5"])
    ]
    data_dir = make_data_dir(tmp_path, incidents_2010s=rows)
    options = {"result_type": "int", "keyword": "theft"}
    assert to_tuples(
        victim_age_bands_udf(spark, data_dir, rule=json.loads, **options)
    ) == [(None, 3), (34, 1)]


def test_unrounded_ranking_writes_single_file_and_never_overwrites(
    spark, closures, tmp_path, reported
):
    closure_top_areas(spark, closures, output_dir=str(tmp_path), run_id="may")
    output_path = tmp_path / "closure_top_areas_may"
    expected = [(2020, 1, None, 100.0), (2020, 2, "Drovers' End", 23 / 160 * 100)]
    expected += [
        (2021, 1, "B", 1 / 3 * 100),
        (2021, 2, "A", 33.33),
        (2021, 3, "C", 25.0),
    ]
    assert read_output_lines(output_path) == [str(row) for row in expected]
    assert len(list(output_path.glob("part-*"))) == 1
    assert reported() == read_output_lines(output_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        closure_top_areas(spark, closures, output_dir=str(tmp_path), run_id="may")


@pytest.mark.parametrize(
    ("job", "rate"),
    [(closure_top_areas_rounded, 14.37), (closure_top_areas_sql, 14.38)],
)
def test_rounded_rankings_are_appended_as_csv(spark, closures, tmp_path, job, rate):
    for _ in range(2):
        job(spark, closures, output_dir=str(tmp_path), top=2)
    lines_per_run = [
        "year,area_name,total_cases,closed_cases,close_rate,rank",
        f"2020,Drovers' End,160,23,{rate},1",
    ]
    lines_per_run += [
        "2020,Fen,4,0,0.0,2",
        "2021,A,10000,3333,33.33,1",
        "2021,B,3,1,33.33,2",
    ]
    assert (
        read_output_lines(
            tmp_path / f"{job.__name__}_{spark.sparkContext.applicationId}"
        )
        == lines_per_run * 2
    )


def test_income_per_person_as_dollars_cents_and_text(spark, tmp_path):
    zip_stats = {
        "a": ("$50,000", "3"),
        "b": ("$100,000,001", "2"),
        "c": ("$1", "8"),
        "d": ("$9", "0"),
        "e": ("---", "2"),
    }
    data_dir = make_data_dir(
        tmp_path / "data",
        zip_income=[
            (zip_code, None, income) for zip_code, (income, _) in zip_stats.items()
        ]
        + [("00901", None, "$5")],
        zip_census=[
            (zip_code, None, None, None, size)
            for zip_code, (_, size) in {**zip_stats, "901": (None, "1")}.items()
        ],
    )
    expected_dollars = [
        ("a", 16667.0),
        ("b", 50000001.0),
        ("c", 0.0),
        ("d", None),
        ("e", None),
    ]
    assert_rows(income_per_person(spark, data_dir), expected_dollars)
    assert_rows(
        income_per_person_cents(spark, data_dir),
        [("a", 16666.67), ("b", 50000000.5), ("c", 0.12)],
    )
    top_income_lines(spark, data_dir, output_dir=str(tmp_path), run_id="1", top=2)
    expected_lines = [
        "Zip Code b: $50000001 per person",
        "Zip Code a: $16667 per person",
    ]
    assert read_output_lines(tmp_path / "top_income_lines_1") == expected_lines


def test_weapon_incident_distance_uses_station_in_same_division(
    spark, tmp_path, reported
):
    weapon_incident = listing(1, mocodes="0001  0002")
    hill_incidents = [
        listing(5, mocodes="0001", area_name="Hill"),
        listing(6, mocodes="1", area_name="Hill"),
    ]
    harbour_stations = [(1, "HARBOUR", "-118", "35"), (2, "harbour", None, "34")]
    data_dir = make_data_dir(
        tmp_path / "data",
        incidents_2010s=[
            weapon_incident,
            listing(2, mocodes="0002", lat="35"),
            listing(3, mocodes="0001", lon="0"),
            listing(4),
        ],
        incidents_2020s=[weapon_incident, *hill_incidents],
        mo_code_lines=[
            ("0001 Aimed a shotGUN",),
            ("0002 Had begun",),
            ("0100 Forced a door",),
        ],
        stations=[*harbour_stations, (3, "FEN", "-118", "34"), (4, "HILL", "", "")],
    )
    weapon_incident_distance(
        spark, data_dir, output_dir=str(tmp_path), run_id="1", keywords=["door"]
    )
    weapon_incident_distance(spark, data_dir, output_dir=str(tmp_path), run_id="1")
    assert reported() == ["HARBOUR 111.195 1", "HARBOUR 55.597 2", "HILL unknown 1"]
    header, harbour_line, hill_line = read_output_lines(
        tmp_path / "weapon_incident_distance_1"
    )
    assert (header, hill_line) == (
        "division,average_distance_km,weapon_incidents",
        "HILL,,1",
    )
    assert harbour_line.startswith("HARBOUR,55.59746")


def test_adhoc_sql_statements_can_query_all_sources(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path / "data",
        incidents_2010s=[listing(1, mocodes="0100 0200", status_desc="Juv Arrest")],
        mo_code_lines=[("0100 Forced a door",)],
    )
    statements = [
        "CREATE OR REPLACE TEMP VIEW uses AS SELECT year, closed, explode(codes) AS mo_code FROM incidents",
        *[
            f"SELECT * FROM {name}"
            for name in ("incidents_2020s", "stations", "zip_income", "zip_census")
        ],
        "SELECT year, closed, description, (SELECT max(line) FROM mo_code_lines) AS `last.line` "
        "FROM uses JOIN method_codes USING (mo_code)",
    ]
    result_df = adhoc_sql(
        spark, data_dir, statements=statements, output_dir=str(tmp_path), run_id="1"
    )
    expected = [(2021, True, "Forced a door", "0100 Forced a door")]
    assert (
        to_tuples(result_df)
        == to_tuples(spark.read.parquet(f"{tmp_path}/adhoc_sql_1"))
        == expected
    )
