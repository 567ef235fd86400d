"""Nearest-neighbour search that matches each row to a site, with no distance limit."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, pandas_udf

from blotter.functions.geo import haversine_m
from blotter.operators.joins import prepare_lookup
from blotter.operators.proximity import join_nearby
from blotter.operators.ranking import first_per_key
from blotter.operators.sphere import haversine, to_vectors
from blotter.sources.workspace import checkpoint

_INITIAL_SEARCH_RADIUS_M = 1_000


def with_nearest_site(
    df: DataFrame,
    sites: DataFrame,
    id_col: str,
    max_broadcast_sites: int = 1_000,
    other_than: str | None = None,
) -> DataFrame:
    """Add the `id_col` (a bigint) of the site nearest to each row, breaking ties by lowest ID.

    Both inputs must have valid `lat` and `lon`. The optional column `other_than` holds a site ID to exclude per row.
    Returns no rows if there are no eligible sites. Up to `max_broadcast_sites` sites are sent to every task, which
    avoids shuffling `df`. Larger site tables are searched by spatial joins with an expanding radius.
    """
    sites = sites.select(id_col, "lat", "lon")
    query_cols = ["lat", "lon", *filter(None, [other_than])]
    collected_sites = sites.take(max_broadcast_sites + 1)
    if len(collected_sites) <= bool(other_than):
        return df.withColumn(id_col, lit(None).cast("bigint")).where(lit(False))
    if len(collected_sites) <= max_broadcast_sites:
        return df.withColumn(
            id_col, _nearest_site_id(sorted(collected_sites), query_cols)
        )
    return df.join(
        prepare_lookup(
            _expanding_radius_search(
                df.select(query_cols).distinct(), sites, id_col, other_than
            )
        ),
        query_cols,
    )


def _nearest_site_id(sites: list[Row], query_cols: list[str]) -> Column:
    site_ids, site_lat, site_lon = map(np.array, zip(*sites))
    site_vectors = to_vectors(site_lat, site_lon).T

    @pandas_udf("bigint")
    def find_nearest(*columns: pd.Series) -> pd.Series:
        lat, lon, *exclusions = (column.to_numpy() for column in columns)
        cosines = to_vectors(lat, lon) @ site_vectors
        for excluded_ids in exclusions:
            cosines[excluded_ids[:, None] == site_ids] = -np.inf
        # Cosine similarity is fast but too imprecise for near ties, so it is only used to select candidates.
        row, site = np.nonzero(cosines >= cosines.max(axis=1, keepdims=True) - 1e-14)
        sort_order = np.lexsort(
            (site, haversine(lat[row], lon[row], site_lat[site], site_lon[site]), row)
        )
        return pd.Series(
            site_ids[site[sort_order[np.searchsorted(row, np.arange(len(lat)))]]]
        )

    # Make the result non-nullable, so a downstream join doesn't add a null filter that evaluates the UDF a second time.
    return coalesce(find_nearest(*query_cols), lit(sites[0][0]).cast("bigint"))


def _expanding_radius_search(
    points: DataFrame, sites: DataFrame, id_col: str, other_than: str | None
) -> DataFrame:
    """Match each point to its nearest site within a radius, retrying unmatched points with a larger radius."""
    order_by = [haversine_m("lat", "lon", "site_lat", "site_lon"), f"site_{id_col}"]
    is_eligible = col(other_than) != col(f"site_{id_col}") if other_than else None
    unmatched_df = checkpoint(points)
    matched_dfs = []
    radius_m = _INITIAL_SEARCH_RADIUS_M
    while not matched_dfs or not unmatched_df.isEmpty():
        matches = first_per_key(
            join_nearby(unmatched_df, sites, radius_m, where=is_eligible),
            points.columns,
            order_by,
        )
        matched_dfs.append(
            checkpoint(
                matches.select(*points.columns, col(f"site_{id_col}").alias(id_col))
            )
        )
        unmatched_df = checkpoint(
            unmatched_df.join(matched_dfs[-1], points.columns, "left_anti")
        )
        radius_m *= 4
    return reduce(DataFrame.union, matched_dfs)
