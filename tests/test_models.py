"""Test model accuracy on held-out data and guard against leakage and irrelevant inputs."""

from collections import Counter
from datetime import date
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from blotter.models.classifiers import predict_case_closure, suggest_offence
from blotter.models.forecast import (
    _coverage_weights,
    forecast_area_incidents,
    forecast_year,
)
from blotter.models.income import estimate_missing_income
from blotter.models.styles import method_profiles
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    make_data_dir,
    listing,
    query_views,
    sample_dir,
    to_tuples,
    read_output_metrics,
)

NEW_ROWS_SQL = "FROM parsed WHERE dr_no NOT IN (SELECT dr_no FROM incidents_2010s)"


def test_closure_model_meets_auc_threshold_on_new_reports(spark, tmp_path):
    scored_pdf = predict_case_closure(
        spark, sample_dir("sf0.01"), output_dir=str(tmp_path)
    ).toPandas()
    closed = scored_pdf["closed"]
    ranks = scored_pdf["probability"].rank()
    area_under_roc = (ranks[closed].mean() - (closed.sum() + 1) / 2) / (~closed).sum()
    assert area_under_roc >= 0.72
    metrics = read_output_metrics(tmp_path / "closure_model/metrics")
    assert metrics == {
        "scored_rows": len(scored_pdf),
        "area_under_roc": pytest.approx(area_under_roc, abs=1e-3),
    }


def test_closure_regression_converges(spark, tmp_path):
    train_rows = pq.read_table(
        f"{sample_dir('sf0.001')}/incidents_2010s.parquet"
    ).to_pylist()
    copies = [{**row, "dr_no": "again"} for row in train_rows]
    scored_df = predict_case_closure(
        spark,
        make_data_dir(tmp_path, incidents_2010s=train_rows, incidents_2020s=copies),
    )
    # At the optimum, the predicted probabilities on the training set sum to the number of closed cases.
    assert np.mean(
        [closed - prob for _, closed, prob in to_tuples(scored_df)]
    ) == pytest.approx(0, abs=1e-4)


def test_exceeding_max_offences_raises_before_collect(spark, awkward_dir):
    with pytest.raises(ValueError, match="max_offences"):
        suggest_offence(spark, awkward_dir, max_offences=3)


def test_closure_model_scores_all_edge_case_rows_without_status_leakage(
    spark, tmp_path
):
    tables = generate_edge_case_tables(1)
    status_variants = [
        listing("twin", status_desc=status) for status in ("Juv Other", "UNK", None)
    ]
    data_dir = make_data_dir(
        tmp_path,
        **{**tables, "incidents_2020s": tables["incidents_2020s"] + status_variants},
    )
    scored_df = predict_case_closure(spark, data_dir)
    assert_rows(
        scored_df.drop("probability"),
        query_views(data_dir, f"SELECT dr_no, closed {NEW_ROWS_SQL}"),
    )
    assert all(0 <= prob <= 1 for *_, prob in to_tuples(scored_df))
    assert (
        len({prob for dr_no, _, prob in to_tuples(scored_df) if dr_no == "twin"}) == 1
    )


def test_offence_model_meets_accuracy_threshold(spark, tmp_path):
    scored_rows = to_tuples(
        suggest_offence(spark, sample_dir("sf0.01"), output_dir=str(tmp_path))
    )
    accuracy = np.mean(
        [offence == suggested for _, offence, suggested in scored_rows if offence]
    )
    assert accuracy >= 0.5
    assert read_output_metrics(tmp_path / "offence_model/metrics")[
        "share_right"
    ] == pytest.approx(accuracy)
    assert PipelineModel.load(f"{tmp_path}/offence_model/pipeline").stages


def test_offence_model_predicts_a_training_label_for_all_edge_case_rows(
    spark, awkward_dir
):
    scored_df = suggest_offence(spark, awkward_dir)
    expected = query_views(
        awkward_dir, f"SELECT dr_no, nullif(upper(crm_cd_desc), '') {NEW_ROWS_SQL}"
    )
    assert_rows(scored_df.drop("suggested_offence"), expected)
    train_labels = query_views(
        awkward_dir,
        "SELECT upper(crm_cd_desc) FROM incidents_2010s WHERE crm_cd_desc <> ''",
    )
    assert set(to_tuples(scored_df.select("suggested_offence"))) <= set(train_labels)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_forecast_beats_seasonal_naive_baseline(spark, tmp_path, sample):
    monthly_sql = "SELECT area_name, date_trunc('month', occurred_at)::DATE, count(*) FROM parsed GROUP BY ALL"
    counts = Counter(
        {
            (area, month): count
            for area, month, count in query_views(sample_dir(sample), monthly_sql)
        }
    )
    rows = to_tuples(
        forecast_area_incidents(spark, sample_dir(sample), output_dir=str(tmp_path))
    )
    areas = {
        area
        for area, month in counts
        if area is not None and month and month.year < 2025
    }
    months = [date(2025, month, 1) for month in range(1, 13)]
    assert sorted(row[:3] for row in rows) == sorted(
        (a, m, counts[a, m]) for a in areas for m in months
    )

    forecast_rmse = (
        np.mean([(forecast - actual) ** 2 for _, _, actual, forecast in rows]) ** 0.5
    )
    naive_rmse = (
        np.mean(
            [
                (counts[area, month.replace(2024)] - actual) ** 2
                for area, month, actual, _ in rows
            ]
        )
        ** 0.5
    )
    assert forecast_rmse < naive_rmse
    metrics = read_output_metrics(tmp_path / "forecast_metrics")
    assert (metrics["forecast_rmse"], metrics["repeated_rmse"]) == pytest.approx(
        (forecast_rmse, naive_rmse)
    )


def test_forecast_captures_trend_and_seasonality_and_ignores_future_data(spark):
    def get_true_count(growth: float, year: int, month: int) -> int:
        return round(
            10_000
            * growth ** (year - 2020 + month / 12)
            * (1.3 if month in (7, 8) else 1)
        )

    growth_by_area = {"rising": 1.03, "falling": 0.97}
    rows = [
        (
            area,
            date(year, month, 1),
            get_true_count(growth, year, month) if year < 2025 else 1,
        )
        for area, growth in growth_by_area.items()
        for year in range(2016, 2027)
        for month in range(1, 13)
    ]
    rows += [("long gone", date(1999, 5, 1), 3), ("new", date(2025, 5, 1), 3)]
    counts_df = spark.createDataFrame(
        rows, "area_name string, month_start date, actual_rows bigint"
    )
    forecasts = {
        (area, month.month): value
        for area, month, value in to_tuples(forecast_year(counts_df, 2025))
    }
    expected = {
        (area, month): get_true_count(growth, 2025, month)
        for area, growth in growth_by_area.items()
        for month in range(1, 13)
    }
    expected |= {("long gone", month): 0 for month in range(1, 13)}
    assert forecasts == pytest.approx(expected, rel=0.02, abs=1e-6)


def test_forecast_uses_oldest_year_and_downweights_outlier_dates(spark):
    def run_forecast(count_2010, outliers=()):
        months = [
            date(year, month, 1) for year in range(2010, 2025) for month in range(1, 13)
        ]
        rows = [
            *(
                ("Fen", month, count_2010 if month.year == 2010 else 100)
                for month in months
            ),
            *outliers,
        ]
        counts_df = spark.createDataFrame(
            rows, "area_name string, month_start date, actual_rows bigint"
        )
        return [value for *_, value in to_tuples(forecast_year(counts_df, 2025))]

    assert run_forecast(100, [("Fen", date(1969, 12, 1), 1)]) == pytest.approx(
        [100] * 12, rel=0.002
    )
    assert all(90 < value < 99 for value in run_forecast(200))


def test_single_month_spike_does_not_downweight_earlier_months(spark):
    months = [
        date(year, month, 1) for year in range(2010, 2025) for month in range(1, 13)
    ]
    totals = dict.fromkeys(months, 100) | {date(2020, 1, 1): 9_000}
    outliers = {
        date(year, month, 1): 1 for year in range(1970, 2000) for month in range(1, 13)
    }
    assert _coverage_weights(totals, 2025) == dict.fromkeys(months, 1.0)
    assert _coverage_weights(totals | outliers, 2025) == dict.fromkeys(
        months, 1.0
    ) | dict.fromkeys(outliers, 0.01)

    rows = [("Fen", *item) for item in totals.items()]
    counts_df = spark.createDataFrame(
        rows, "area_name string, month_start date, actual_rows bigint"
    )
    non_spike_forecasts = [
        value
        for _, month, value in to_tuples(forecast_year(counts_df, 2025))
        if month.month > 1
    ]
    assert non_spike_forecasts == pytest.approx([100] * 11, rel=0.02)


def test_forecast_preserves_per_area_seasonality_for_high_volume_areas(spark):
    def get_true_count(area: str, month: int) -> int:
        return (
            26_000
            if (area, month)
            in {("beach", 6), ("beach", 7), ("slopes", 12), ("slopes", 1)}
            else 20_000
        )

    area_months = [
        (area, month) for area in ("beach", "slopes") for month in range(1, 13)
    ]
    rows = [
        (area, date(year, month, 1), get_true_count(area, month))
        for area, month in area_months
        for year in range(2016, 2025)
    ]
    counts_df = spark.createDataFrame(
        rows, "area_name string, month_start date, actual_rows bigint"
    )
    forecasts = {
        (area, month.month): value
        for area, month, value in to_tuples(forecast_year(counts_df, 2025))
    }
    assert forecasts == pytest.approx(
        {key: get_true_count(*key) for key in area_months}, rel=0.01
    )


def test_income_is_not_imputed_when_fit_is_rank_deficient(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        zip_income=[
            (str(zip_code), None, f"${zip_code}0,000") for zip_code in (1, 2, 4)
        ],
        zip_census=[
            (str(zip_code), None, f"{30.1 + 3.3 * zip_code:.1f}", None, str(zip_code))
            for zip_code in (1, 2, 3, 4)
        ],
    )
    known_incomes = [
        (str(zip_code), False, zip_code * 10_000.0, 10_000.0) for zip_code in (1, 2, 4)
    ]
    assert_rows(
        estimate_missing_income(spark, data_dir),
        [*known_incomes, ("3", True, None, None)],
    )


def test_method_profiles_recovers_synthetic_styles(spark, tmp_path):
    rng = Random(1)
    codes_by_style = {"door": "abcdef", "fraud": "ghijkl", "street": "mnopqr"}
    rows = [
        listing(
            f"{style} {n}",
            mocodes=" ".join([*rng.sample(codes, 3), *rng.sample("xyz", n % 2)]),
        )
        for style, codes in codes_by_style.items()
        for n in range(150)
    ]
    rows += [
        listing("mixed", mocodes="a b c"),
        listing("mixed", mocodes=" g  h i"),
        listing("none", mocodes=None),
    ]
    lines = [
        (f"{code} {style}",)
        for style, codes in codes_by_style.items()
        for code in codes
    ]
    data_dir = make_data_dir(tmp_path, incidents_2010s=rows, mo_code_lines=lines)
    profiles = {
        row.dr_no: row for row in method_profiles(spark, data_dir, styles=3).collect()
    }

    assert all(sum(row.style_mix) == pytest.approx(1) for row in profiles.values())
    assert sorted(profiles.pop("mixed").style_mix) == pytest.approx(
        [0, 0.5, 0.5], abs=0.1
    )
    style_name_counts = Counter(
        (dr_no.split()[0], row.style_name) for dr_no, row in profiles.items()
    )
    assert style_name_counts == {
        (style, " / ".join([style] * 3)): 150 for style in codes_by_style
    }


def test_method_profiles_finds_rare_style_outside_top_2000_codes(spark, tmp_path):
    rng = Random(2)
    style_sizes = {"door": (1_050, 4_000), "fraud": (1_050, 4_000), "rare": (100, 90)}
    rows = [
        listing(
            f"{style} {n}",
            mocodes=" ".join(
                f"{style}{code}" for code in rng.sample(range(num_codes), 5)
            ),
        )
        for style, (num_codes, num_reports) in style_sizes.items()
        for n in range(num_reports)
    ]
    code_counts = Counter(code for row in rows for code in row["mocodes"].split())
    assert (
        sum(code.startswith("rare") for code, _ in code_counts.most_common(2_000)) == 0
    )

    data_dir = make_data_dir(tmp_path, incidents_2010s=rows)
    assignments = to_tuples(
        method_profiles(spark, data_dir, styles=3).select("dr_no", "main_style")
    )
    assert {dr_no for dr_no, style in assignments if style == 3} == {
        f"rare {n}" for n in range(90)
    }
    with pytest.raises(ValueError, match="max_weights"):
        method_profiles(spark, data_dir, styles=3, max_weights=6_000)


def test_unsupervised_styles_predict_offences_better_than_majority_baseline(spark):
    data_dir = sample_dir("sf0.01")
    offences = dict(
        query_views(
            data_dir,
            "SELECT dr_no, upper(crm_cd_desc) FROM parsed WHERE len(codes) > 0",
        )
    )
    styles = dict(
        to_tuples(method_profiles(spark, data_dir).select("dr_no", "main_style"))
    )
    assert styles.keys() == offences.keys()
    pair_counts = Counter((style, offences[dr_no]) for dr_no, style in styles.items())
    correct_from_style = sum(
        max(n for (s, _), n in pair_counts.items() if s == style)
        for style in {*styles.values()}
    )
    correct_from_baseline = max(Counter(offences.values()).values())
    assert correct_from_style > 4 * correct_from_baseline


@pytest.mark.parametrize(
    "job", [predict_case_closure, suggest_offence, method_profiles]
)
def test_model_raises_on_empty_training_data(spark, tmp_path, job):
    with pytest.raises(ValueError, match="to learn from"):
        job(spark, make_data_dir(tmp_path))
