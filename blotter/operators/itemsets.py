"""Apriori-style frequent itemset mining.

A transaction is a row whose `items` are distinct strings without spaces, sorted ascending. Transactions are only
scanned: each task counts itemsets locally, and only the counts are shuffled. FP-growth would instead load all
transactions containing a frequent item into a single task's memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    size,
    substring_index,
)

from blotter.operators.joins import broadcast_if_small
from blotter.sources.workspace import checkpoint, materialize_to_parquet


def frequent_itemsets(
    transactions: DataFrame, min_count: int, max_size: int | None = None
) -> list[DataFrame]:
    """Return the itemsets found in at least `min_count` transactions, as one DataFrame per size starting at 1.

    Each DataFrame has `itemset` (space-separated items) and `sets` (the support count). The list ends at `max_size`
    or, if that is unset, with the first empty level. Only frequent itemsets are extended, so the cost of a long
    transaction depends on its overlap with others, not on its number of subsets. `transactions` is scanned several
    times and should be materialised.

    Each level extends the previous level's frontier: one row per transaction and frequent itemset in it, with the
    remaining `items`. A transaction drops out of the frontier once all its itemsets have been pruned.
    """
    frontier = transactions.select(lit(None).cast("string").alias("itemset"), "items")
    levels = []
    prev_level = None
    while True:
        candidates = _extend_itemsets(frontier)
        if prev_level is not None:
            candidate_suffix = substring_index("itemset", " ", -len(levels))
            candidates = candidates.join(
                prev_level.toDF("suffix"),
                candidate_suffix == col("suffix"),
                "left_semi",
            )
        counts = candidates.groupBy("itemset").agg(count("*").alias("sets"))
        levels.append(checkpoint(counts.filter(col("sets") >= min_count)))
        if len(levels) >= max_size if max_size else levels[-1].isEmpty():
            return levels
        prev_level = broadcast_if_small(levels[-1].select("itemset"))
        frontier = candidates.filter(size("items") > 0).join(
            prev_level, "itemset", "left_semi"
        )
        # Don't materialise the first frontier: it is the largest, and recomputing it is as fast as reading it back.
        if len(levels) > 1:
            frontier = materialize_to_parquet(frontier)


def _extend_itemsets(frontier: DataFrame) -> DataFrame:
    exploded_df = frontier.select("*", posexplode("items").alias("place", "item"))
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return exploded_df.select(
        concat_ws(" ", "itemset", "item").alias("itemset"),
        remaining_items.alias("items"),
    )
