"""Income per person: a ZIP code's median household income divided by its average household size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    format_string,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from blotter.functions.numeric import round_to_cents
from blotter.functions.parsing import parse_currency, parse_number
from blotter.operators.parsed import with_computed
from blotter.operators.skew import join_many_to_many
from blotter.sources.catalog import CENSUS, INCOME
from blotter.sources.readers import conform_to_schema, read_table
from blotter.sources.workspace import checkpoint, resolve_run_dir
from blotter.sources.writers import log_lines, write_lines

INCOME_COLUMNS = ("zip_code", "estimated_median_income")
HOUSEHOLD_SIZE_COLUMNS = ("zip_code", "average_household_size")


def income_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income per person in whole units for each pair of income and census rows sharing a ZIP code.

    ZIP codes are joined as exact strings, and duplicate keys produce multiple rows. The estimate is null if either
    value is invalid or the household size is 0. `zip_coverage` lists the affected ZIP codes.
    """
    return _rounded_income_per_person(
        join_many_to_many(
            *read_incomes_and_household_sizes(spark, data_dir), "zip_code"
        )
    )


def income_per_person_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income per person from the converted Parquet datasets, with no fallback to raw files."""
    income = conform_to_schema(
        spark.read.parquet(f"{data_dir}/{INCOME.name}.parquet"), INCOME, INCOME_COLUMNS
    )
    census = conform_to_schema(
        spark.read.parquet(f"{data_dir}/{CENSUS.name}.parquet"),
        CENSUS,
        HOUSEHOLD_SIZE_COLUMNS,
    )
    return _rounded_income_per_person(
        join_many_to_many(*_parse_income_and_census(income, census), "zip_code")
    )


def income_per_person_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income per person to the cent, excluding rows with an empty ZIP code or an invalid value."""
    incomes, household_sizes = read_incomes_and_household_sizes(spark, data_dir)
    valid_incomes = incomes.filter((col("zip_code") != "") & col("income").isNotNull())
    return (
        join_many_to_many(
            valid_incomes, household_sizes.filter(col("size") != 0), "zip_code"
        )
        .withColumn("unrounded", try_divide("income", "size"))
        .select("zip_code", round_to_cents("unrounded").alias("income_per_person"))
    )


def top_income_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Write the ZIP codes with the highest income per person to a single text file.

    A ZIP code with multiple records is ranked by its maximum income divided by its minimum household size.
    """
    incomes, household_sizes = read_incomes_and_household_sizes(spark, data_dir)
    max_incomes = (
        incomes.filter(col("income") > 0)
        .groupBy("zip_code")
        .agg(F.max("income").alias("income"))
    )
    min_sizes = (
        household_sizes.filter(col("size") > 0)
        .groupBy("zip_code")
        .agg(F.min("size").alias("size"))
    )
    zones = _rounded_income_per_person(max_incomes.join(min_sizes, "zip_code"))
    top_zones = zones.orderBy(desc("income_per_person"), "zip_code").limit(top)
    sorted_zones = sort_array(
        collect_list(struct(-col("income_per_person"), "zip_code", "income_per_person"))
    )
    report = checkpoint(
        top_zones.select(posexplode(sorted_zones).alias("place", "zone"))
        .select(
            (col("place") + 1).alias("position"),
            "zone.zip_code",
            "zone.income_per_person",
        )
        .withColumn(
            "line",
            format_string(
                "Zip Code %s: $%.0f per person", "zip_code", "income_per_person"
            ),
        )
    )
    run_dir = resolve_run_dir(spark, output_dir, "top_income_lines", run_id)
    write_lines(report, col("line"), ["position"], run_dir, "overwrite")
    return log_lines(report, col("line"))


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ZIP codes that are dropped, duplicated or have a null estimate in the income report, with the reason."""
    incomes, household_sizes = read_incomes_and_household_sizes(spark, data_dir)
    source_rows = incomes.withColumn("in_income", lit(True)).unionByName(
        household_sizes.withColumn("in_census", lit(True)), allowMissingColumns=True
    )
    income_rows = count("in_income")
    census_rows = count("in_census")
    problem = (
        when(col("zip_code").isNull(), "no_key")
        .when(income_rows == 0, "no_income")
        .when(census_rows == 0, "no_census")
        .when(income_rows + census_rows > 2, "repeated")
        .when(count("income") == 0, "bad_income")
        .when(count_if(col("size") != 0) == 0, "bad_size")
    )
    return (
        source_rows.groupBy("zip_code")
        .agg(
            income_rows.alias("income_rows"),
            census_rows.alias("census_rows"),
            problem.alias("problem"),
        )
        .filter(isnotnull("problem"))
    )


def read_incomes_and_household_sizes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read all income (`zip_code`, `income`) and census (`zip_code`, `size`) rows. Unparseable values become null."""
    return _parse_income_and_census(
        read_table(spark, data_dir, INCOME, *INCOME_COLUMNS),
        read_table(spark, data_dir, CENSUS, *HOUSEHOLD_SIZE_COLUMNS),
    )


def _parse_income_and_census(
    income: DataFrame, census: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        with_computed(income, income=parse_currency("estimated_median_income")).select(
            "zip_code", "income"
        ),
        with_computed(census, size=parse_number("average_household_size")).select(
            "zip_code", "size"
        ),
    )


def _rounded_income_per_person(joined: DataFrame) -> DataFrame:
    return joined.select(
        "zip_code", F.round(try_divide("income", "size")).alias("income_per_person")
    )
