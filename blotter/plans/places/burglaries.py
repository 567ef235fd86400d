"""Spatiotemporal proximity analysis of burglaries.

A single hotspot can contain too many burglaries to enumerate every pair. Both jobs avoid this by pre-aggregating each
period to one row per point and one per patch of points, then comparing against those aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from blotter.functions.clock import DAY, HOUR, time_bucket, to_epoch_seconds
from blotter.functions.parsing import parse_time
from blotter.functions.text import contains_any_keyword
from blotter.functions.vocabulary import BURGLARY_KEYWORD
from blotter.operators.components import connected_components
from blotter.operators.joins import prepare_lookup
from blotter.operators.parsed import filter_valid_coordinates, filter_parsed
from blotter.operators.patches import PatchSearch
from blotter.operators.proximity import clique_cell
from blotter.operators.ranking import first_per_key, number_rows
from blotter.plans.methods.combinations import collect_report_codes
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint

# Time and location of a burglary. Reports with multiple records use the first in this sort order.
_EVENT_KEY = ["second", "lat", "lon"]
_SITE_KEY = ["period", "lat", "lon"]


def near_repeat_burglaries(
    spark: SparkSession,
    data_dir: str,
    *,
    metres: float = 200,
    days: int = 14,
    keyword: str = BURGLARY_KEYWORD
) -> DataFrame:
    """Find near-repeat burglaries, each with its precursor count and most recent precursor.

    A precursor is a strictly earlier burglary within `days` and `metres`, both inclusive.
    """
    records = _read_burglaries(spark, data_dir, keyword).select("dr_no", *_EVENT_KEY)
    burglaries = checkpoint(first_per_key(records, ["dr_no"], _EVENT_KEY))
    events = burglaries.groupBy(*_EVENT_KEY).agg(
        count("*").alias("burglaries"), F.min("dr_no").alias("dr_no")
    )
    # This ordering gives the latest precursor the highest position, with ties going to the lowest report number.
    timeline = number_rows(events, ["second", desc("dr_no")])
    previous = timeline.select("position", "dr_no", "second").toDF(
        "latest", "previous_dr_no", "previous_second"
    )
    precursors = (
        _count_precursors(timeline, metres, days * DAY)
        .groupBy(*_EVENT_KEY)
        .agg(F.sum("precursors").alias("precursors"), F.max("latest").alias("latest"))
        .join(previous, "latest")
        .withColumn("seconds_since", col("second") - col("previous_second"))
        .drop("latest", "previous_second")
    )
    return burglaries.join(precursors, _EVENT_KEY).drop(*_EVENT_KEY)


def _count_precursors(
    timeline: DataFrame, metres: float, window_seconds: int
) -> DataFrame:
    """Return partial counts of each event's `precursors`, each with the position of its `latest` precursor.

    A site is a point or a patch within one period. If all its burglaries fall in the event's lookback window, its
    totals are used directly. The site's timeline is only queried when it partially overlaps the window.
    """
    timeline = timeline.withColumn("period", time_bucket("second", window_seconds))
    site_aggs = [
        *_time_range_aggs(),
        F.sum("burglaries").alias("total"),
        F.max("position").alias("latest"),
    ]
    event_time = col("second")
    first_time = col("site_first")
    last_time = col("site_last")
    search = PatchSearch(
        checkpoint(timeline.groupBy(*_SITE_KEY).agg(*site_aggs)),
        metres,
        on=["period"],
        totals={"first": F.min, "last": F.max, "total": F.sum, "latest": F.max},
        where=(first_time < event_time) & (last_time >= event_time - window_seconds),
    )
    interior, boundary = search.patches_in_reach(
        _replicate_to_previous_period(timeline.select(*_EVENT_KEY, "period"))
    )
    points = search.points_in_reach(boundary).withColumn(
        "site", _point_site("site_lat", "site_lon")
    )
    sites = interior.withColumn("site", _patch_site(col("site_patch"))).unionByName(
        points.drop("site_lat", "site_lon")
    )
    partial_site = when(
        (last_time >= event_time) | (first_time < event_time - window_seconds),
        col("site"),
    ).alias("site")
    precursor_aggs = F.sum("site_total").alias("precursors"), F.max(
        "site_latest"
    ).alias("latest")
    totals = checkpoint(sites.groupBy(*_EVENT_KEY, partial_site).agg(*precursor_aggs))
    timeline = timeline.withColumn(
        "site", explode(array(_point_site("lat", "lon"), _patch_site(search.patch())))
    )
    fully_covered = totals.filter(col("site").isNull()).drop("site")
    return fully_covered.unionByName(
        _clip_totals_to_window(
            totals.filter(isnotnull("site")), timeline, window_seconds
        )
    )


def _point_site(lat_col: str, lon_col: str) -> Column:
    return struct(
        "period",
        col(lat_col).alias("lat"),
        col(lon_col).alias("lon"),
        lit(False).alias("is_patch"),
    )


def _patch_site(patch: Column) -> Column:
    return struct(
        "period",
        patch["lat"].alias("lat"),
        patch["lon"].alias("lon"),
        lit(True).alias("is_patch"),
    )


def _clip_totals_to_window(
    totals: DataFrame, timeline: DataFrame, window_seconds: int
) -> DataFrame:
    """Clip each site's totals to the lookback window using its running count at the window boundary.

    An event's window covers the start of its own period and the end of the previous one. Lookups are deduplicated by
    site and timestamp, so neighbouring events share the result.
    """
    is_same_period = col("site.period") == time_bucket("second", window_seconds)
    queries = totals.withColumn(
        "at", col("second") - when(is_same_period, 0).otherwise(window_seconds)
    )
    running_counts = prepare_lookup(
        _running_counts(timeline, queries.select("site", "at").distinct())
    )
    prior_count = col("earlier")
    return queries.join(running_counts, ["site", "at"]).select(
        *_EVENT_KEY,
        when(is_same_period, prior_count)
        .otherwise(col("precursors") - prior_count)
        .alias("precursors"),
        when(is_same_period, col("last_earlier"))
        .otherwise(col("latest"))
        .alias("latest"),
    )


def _running_counts(timeline: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the count (`earlier`) and latest position (`last_earlier`) of each `site`'s burglaries before `at`.

    Each site's timeline is partitioned by hour, and each hour is offset by the totals of the preceding hours.
    """
    events = timeline.select(
        "site", col("second").alias("at"), "burglaries", "position"
    )
    matched_events = events.join(queries.select("site").distinct(), "site", "left_semi")
    combined = queries.unionByName(matched_events, allowMissingColumns=True).fillna(
        0, ["burglaries"]
    )
    combined = checkpoint(combined.withColumn("hour", time_bucket("at", HOUR)))
    prior_hours_window = (
        Window.partitionBy("site")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_offsets = combined.groupBy("site", "hour").agg(
        coalesce(F.sum(F.sum("burglaries")).over(prior_hours_window), lit(0)).alias(
            "carried"
        ),
        F.max(F.max("position")).over(prior_hours_window).alias("last_carried"),
    )
    # Query rows have `burglaries` = 0, so they sort before events with the same timestamp and exclude them.
    running_window = Window.partitionBy("site", "hour").orderBy("at", "burglaries")
    running_cols = {
        "earlier": col("carried") + F.sum("burglaries").over(running_window),
        "last_earlier": greatest(
            "last_carried", F.max("position").over(running_window)
        ),
    }
    running_totals = combined.join(hourly_offsets, ["site", "hour"]).withColumns(
        running_cols
    )
    return running_totals.filter(col("burglaries") == 0).select(
        "site", "at", *running_cols
    )


def burglary_series(
    spark: SparkSession,
    data_dir: str,
    *,
    metres: float = 200,
    days: int = 14,
    keyword: str = BURGLARY_KEYWORD
) -> DataFrame:
    """Find series as connected components of burglaries linked by a shared MO code and proximity in space and time.

    The series ID is its lowest report number. Unlinked burglaries are excluded.
    """
    burglaries = collect_report_codes(
        _read_burglaries(spark, data_dir, keyword),
        F.min(struct(*_EVENT_KEY)).alias("moment"),
    )
    report_codes = checkpoint(burglaries).select(
        "dr_no", "moment.*", explode("items").alias("mo_code")
    )
    members = checkpoint(
        connected_components(_build_edges(report_codes, metres, days * DAY))
    )
    series = members.groupBy("component").agg(
        F.min("node").alias("series_id"), count("*").alias("series_size")
    )
    return members.join(prepare_lookup(series), "component").select(
        col("node").alias("dr_no"), "series_id", "series_size"
    )


def _build_edges(
    report_codes: DataFrame, metres: float, window_seconds: int
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full pairwise graph.

    Burglaries with the same code, period and grid cell form a clique, so each only needs an edge to its leader, the
    lowest report number. Across cliques, a point links to a nearby patch or point if its first burglary is at most
    `window_seconds` after the last one there, which adds an edge between their leaders. A patch is represented by its
    lowest leader, to which all its other leaders are connected. Patches are not expanded if the edge is already known.
    """
    cell_cols = clique_cell(metres)
    clique_key = [*cell_cols, "period", "mo_code"]
    report_codes = report_codes.withColumns(
        {"period": time_bucket("second", window_seconds), **cell_cols}
    )
    cliques = report_codes.groupBy(*clique_key).agg(
        F.min("dr_no").alias("leader"), count("*").alias("members")
    )
    leaders = prepare_lookup(cliques.filter(col("members") > 1).drop("members"))
    with_leaders = report_codes.join(leaders, clique_key, "left").withColumn(
        "leader", coalesce("leader", "dr_no")
    )
    points = checkpoint(
        with_leaders.groupBy("leader", "mo_code", *_SITE_KEY).agg(*_time_range_aggs())
    )
    is_linked = (col("leader") != col("site_leader")) & (
        col("first") - col("site_last") <= window_seconds
    )
    search = PatchSearch(
        points.drop("first"),
        metres,
        ["period", "mo_code"],
        {"leader": F.min, "last": F.max},
        is_linked,
    )
    interior, boundary = search.patches_in_reach(
        _replicate_to_previous_period(points.drop("last"))
    )
    edge_key = ["leader", "site_leader"]
    interior_edges = interior.select(edge_key).distinct()
    boundary_matches = search.points_in_reach(
        boundary.join(prepare_lookup(interior_edges), edge_key, "left_anti")
    )
    return (
        with_leaders.select("dr_no", "leader")
        .union(interior_edges)
        .union(boundary_matches.select(edge_key))
        .toDF("a", "b")
    )


def _read_burglaries(spark: SparkSession, data_dir: str, keyword: str) -> DataFrame:
    incidents = read_incidents(
        spark, data_dir, "dr_no", "crm_cd_desc", "date_occ", "mocodes", "lat", "lon"
    )
    geolocated = filter_valid_coordinates(
        incidents.filter(contains_any_keyword("crm_cd_desc", keyword))
    )
    return filter_parsed(geolocated, second=to_epoch_seconds(parse_time("date_occ")))


def _time_range_aggs() -> tuple[Column, Column]:
    return F.min("second").alias("first"), F.max("second").alias("last")


def _replicate_to_previous_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", explode(array("period", col("period") - 1)))
