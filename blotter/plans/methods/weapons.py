"""Incidents that involved a weapon.

Weapon codes are found by keyword substring match on their descriptions, so both 'shotgun' and 'begun' match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode_outer,
    isnull,
    sort_array,
    struct,
)

from blotter.functions.text import tokens
from blotter.functions.vocabulary import WEAPON_KEYWORDS
from blotter.operators.parsed import filter_valid_coordinates
from blotter.plans.closure.counts import (
    case_count_aggs,
    summed_case_count_aggs,
    with_close_rate,
)
from blotter.plans.methods.dictionary import explode_mo_codes, find_codes_by_keywords
from blotter.plans.victims.age_bands import VICTIM_COLUMNS, assign_age_bands
from blotter.sources.readers import read_dictionary, read_incidents

WEAPON_COLUMNS = ("dr_no", "area_name", "mocodes", "lat", "lon")


def extract_weapon_uses(
    incidents: DataFrame,
    dictionary: DataFrame,
    keywords: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Return one row per weapon code occurrence (`mo_code`) in a batch or streaming DataFrame."""
    return explode_mo_codes(incidents).join(
        find_codes_by_keywords(dictionary, keywords), "mo_code"
    )


def read_located_weapon_uses(
    spark: SparkSession, data_dir: str, keywords: Sequence[str]
) -> DataFrame:
    """Apply `extract_weapon_uses` to both extracts and keep rows with non-zero numeric coordinates."""
    uses = extract_weapon_uses(
        read_incidents(spark, data_dir, *WEAPON_COLUMNS),
        read_dictionary(spark, data_dir),
        keywords,
    )
    return filter_valid_coordinates(uses, on_globe_only=False)


def weapon_incidents(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Return one row per geolocated weapon incident, with the weapon codes from all its records.

    If the records have conflicting locations, take the first ordered by area (nulls last), latitude and longitude.
    """
    location = struct(isnull("area_name"), "area_name", "lat", "lon")
    codes = array_join(sort_array(collect_set("mo_code")), " ")
    return (
        read_located_weapon_uses(spark, data_dir, keywords)
        .groupBy("dr_no")
        .agg(F.min(location).alias("place"), codes.alias("weapon_codes"))
        .select("dr_no", "place.area_name", "place.lat", "place.lon", "weapon_codes")
    )


def weapon_closure_by_age_band(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Compare closure rates for armed and unarmed aggravated assaults by victim age band."""
    victims = assign_age_bands(
        read_incidents(spark, data_dir, *VICTIM_COLUMNS, "mocodes", "status_desc")
    )
    weapon_codes = find_codes_by_keywords(
        read_dictionary(spark, data_dir), keywords
    ).toDF("weapon_code")
    # Records have no unique key. Pre-aggregating by code list provides one to regroup on after the explode and join.
    case_counts = victims.groupBy("age_group", "mocodes").agg(*case_count_aggs())
    return with_close_rate(
        case_counts.withColumn("mo_code", explode_outer(tokens("mocodes")))
        .join(weapon_codes, col("mo_code") == col("weapon_code"), "left")
        .groupBy(*case_counts.columns)
        .agg((count("weapon_code") > 0).alias("armed"))
        .groupBy("age_group", "armed")
        .agg(*summed_case_count_aggs())
    )
