"""Addresses with repeat incidents. Addresses are normalised for case and whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, trim

from blotter.functions.clock import DAY, from_seconds, to_epoch_seconds
from blotter.functions.parsing import parse_time
from blotter.functions.text import canonical
from blotter.operators.frequencies import heavy_hitters
from blotter.operators.runs import sessionise
from blotter.sources.readers import read_incidents


def frequent_addresses(
    spark: SparkSession, data_dir: str, *, one_in: int = 2_000
) -> DataFrame:
    """Find addresses that account for at least `1 / one_in` of the records with an address. Counts are exact."""
    addresses = _read_with_address(spark, data_dir).select(
        canonical("address").alias("place")
    )
    return heavy_hitters(addresses, "place", one_in).withColumnRenamed(
        "frequency", "estimated_rows"
    )


def repeat_address_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pause_days: int = 30,
    min_reports: int = 3,
) -> DataFrame:
    """Sessionise reports by address with a maximum gap of `max_pause_days`, keeping episodes of `min_reports` or more."""
    incidents = _read_with_address(
        spark, data_dir, "dr_no", "area_name", "date_occ"
    ).filter(isnotnull("area_name"))
    normalised = incidents.withColumns(
        {"area": canonical("area_name"), "place": canonical("address")}
    )

    def summarise_episodes(sessionised: DataFrame) -> DataFrame:
        return sessionised.groupBy("area", "place", "episode").agg(
            from_seconds(F.min("second")).alias("started_at"),
            from_seconds(F.max("second")).alias("ended_at"),
            count_distinct("dr_no").alias("reports"),
        )

    event_time = to_epoch_seconds(parse_time("date_occ"))
    episodes = sessionise(
        normalised,
        ["place", "area"],
        event_time,
        max_pause_days * DAY,
        summarise=summarise_episodes,
    )
    return episodes.filter(col("reports") >= min_reports).drop("episode")


def _read_with_address(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_incidents(spark, data_dir, "address", *columns).filter(
        trim("address") != ""
    )
