"""Impute missing values in the income table from census data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    isnotnull,
    log,
    var_pop,
    when,
)

from blotter.plans.income.zones import read_zones
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_parquet

# Age and size are collinear to within double precision if one minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_missing_income(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the income of every zone that has a median age and a household size, imputing missing values.

    Fits ln(income) = a + b * age + c * size by least squares on the zones that have all three values, and saves the
    coefficients. If there is no unique solution, the coefficients and the estimates are null.
    """
    zones = read_zones(spark, data_dir).select("zip_code", "income", "age", "size")
    zones = checkpoint(zones.dropna(subset=["age", "size"]))
    coefs = write_parquet(
        fit_log_income(zones), f"{resolve_output_dir(spark, output_dir)}/income_model"
    ).first()
    estimate = exp(
        col("age") * coefs.per_year_of_age
        + col("size") * coefs.per_person
        + coefs.intercept
    )
    household_income = coalesce("income", estimate)
    return zones.select(
        "zip_code",
        col("income").isNull().alias("estimated"),
        household_income.alias("household_income"),
        (household_income / col("size")).alias("income_per_person"),
    )


def fit_log_income(zones: DataFrame) -> DataFrame:
    """Return one row with `intercept`, `per_year_of_age` and `per_person`, solved from covariances in a single pass."""
    log_income = log("income")
    var_age = var_pop("age")
    var_size = var_pop("size")
    cov_age_size = covar_pop("age", "size")
    cov_age_income = covar_pop("age", log_income)
    cov_size_income = covar_pop("size", log_income)
    determinant = var_age * var_size - cov_age_size**2
    safe_determinant = when(
        determinant > _COLLINEARITY_TOLERANCE * var_age * var_size, determinant
    )
    age_coef = (
        var_size * cov_age_income - cov_age_size * cov_size_income
    ) / safe_determinant
    size_coef = (
        var_age * cov_size_income - cov_age_size * cov_age_income
    ) / safe_determinant
    return zones.filter(isnotnull("income")).agg(
        (avg(log_income) - age_coef * avg("age") - size_coef * avg("size")).alias(
            "intercept"
        ),
        age_coef.alias("per_year_of_age"),
        size_coef.alias("per_person"),
        count("*").alias("zones"),
    )
