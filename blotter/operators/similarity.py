"""Exact set similarity join using Jaccard similarity.

If two sorted sets meet the similarity threshold, each has a bounded number of items that the other lacks. Their first
k shared items can therefore be selected from either set by skipping at most that many. Each such selection is a
signature of the set, and only sets that share a signature are compared. This is prefix filtering with multi-item
signatures, which matters when the vocabulary is so small that any single item occurs in a large fraction of the sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
)

from blotter.functions.numeric import bucketize
from blotter.operators.parsed import with_computed
from blotter.operators.proximity import self_join_within_time

# Signature lengths for sets of under 15 items, under 100, and larger. Large sets may skip many items, so their
# signatures must be short to limit the number of combinations.
_SIZE_EDGES = (15, 100)
_SIGNATURE_ITEMS = (6, 2, 1)


def similar_pairs(
    sets: DataFrame, id_col: str, min_similarity: float, seconds: int, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `min_size` items that meet `min_similarity` and are at most `seconds` apart.

    `sets` has one row per `id_col`, with a `second` and with distinct `items` in ascending order. Returns each
    pair once: the smaller ID, the greater as `other_<id_col>`, and their `similarity`.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    sets = sets.filter(F.size("items") >= max(min_size, 1)).select(
        id_col, "second", "items"
    )
    candidates = self_join_within_time(
        _with_signatures(sets, min_similarity, min_size), id_col, ["signature"], seconds
    )
    size = F.size("items")
    other_size = F.size("other_items")
    overlap = F.size("shared")
    # A pair can match on several signatures; deduplicate by keeping the one made of its first shared items.
    shared_prefix = F.slice(
        "shared", 1, _signature_length(least(size, other_size), min_similarity)
    )
    return (
        with_computed(candidates, shared=array_intersect("items", "other_items"))
        .filter(col("signature") == array_join(shared_prefix, " "))
        .select(
            id_col,
            f"other_{id_col}",
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _with_signatures(
    sets: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    size = F.size("items")
    min_overlap = _ceil_with_tolerance(size * min_similarity)
    candidate_sizes = sequence(greatest(min_overlap, lit(min_size)), size)
    lengths = array_distinct(
        transform(
            candidate_sizes, lambda smaller: _signature_length(smaller, min_similarity)
        )
    )
    signatures = (
        sets.withColumn("length", explode(lengths))
        .withColumn("may_skip", size - greatest(min_overlap, "length"))
        .withColumns({"skipped": lit(0), "signature": lit(None).cast("string")})
    )
    for position in range(max(_SIGNATURE_ITEMS)):
        is_incomplete = col("length") > position
        skip_counts = sequence(
            "skipped", when(is_incomplete, col("may_skip")).otherwise(col("skipped"))
        )
        next_item = when(is_incomplete, get("items", col("skipped") + position))
        signatures = signatures.withColumn("skipped", explode(skip_counts))
        signatures = signatures.withColumn(
            "signature", concat_ws(" ", "signature", next_item)
        )
    return signatures.select(*sets.columns, "signature")


def _signature_length(smaller_size: Column, min_similarity: float) -> Column:
    """Return a pair's signature length from the size of its smaller set, capped at the guaranteed overlap."""
    min_overlap = _ceil_with_tolerance(
        smaller_size * (2 * min_similarity / (1 + min_similarity))
    )
    return least(bucketize(smaller_size, _SIZE_EDGES, _SIGNATURE_ITEMS), min_overlap)


def _ceil_with_tolerance(bound: Column) -> Column:
    """Round a lower bound up, with a tolerance so that floating-point error can't push it to the next integer."""
    return ceil(bound - 1e-9).cast("int")
