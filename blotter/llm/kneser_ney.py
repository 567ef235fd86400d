"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), implemented with DataFrame joins.

    p(w | h) = (c(hw) - D(c(hw))) / total(h) + backoff(h) * p(w | h without its first byte)

At the highest order, c is the occurrence count; at lower orders it is the continuation count, the number of distinct
bytes preceding an n-gram. total(h) is the sum of c(hw) over all w. D is one of three discounts per order, and
backoff(h) is the fraction of total(h) removed by discounting. The recursion ends in a uniform distribution.

The model remains a distributed table, sharded by context. An n-gram has at most 256 extensions on either side, so
even very frequent text creates no hot keys in these aggregations and joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform_values,
    try_element_at,
    when,
)

from blotter.llm.ngrams import MAX_ORDER, START, count_ngrams
from blotter.sources.workspace import materialize_to_parquet

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def fit_model(texts: DataFrame, order: int) -> DataFrame:
    """Fit a model on `utf8` texts and materialize it.

    Each row holds an order `n`, a `context`, its `backoff` weight and each next byte's discounted probability `share`.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    counts = materialize_to_parquet(_adjusted_counts(count_ngrams(texts, order), order))
    count_histogram = (
        counts.filter(col("count") <= 4).groupBy("n", "count").agg(F.count("*"))
    )
    counts_of_counts = {
        (n, count): n_ngrams for n, count, n_ngrams in count_histogram.collect()
    }
    discount_table = [
        value
        for n in range(1, order + 1)
        for value in discounts([counts_of_counts.get((n, c), 0) for c in (1, 2, 3, 4)])
    ]
    discount = get(
        lit(discount_table),
        (3 * (col("n") - 1) + least("count", lit(3)) - 1).cast("int"),
    )

    discounted = struct(_last_bytes(lit(1)).cast("short"), col("count") - discount)
    contexts = counts.groupBy("n", _context()).agg(
        F.sum("count").alias("total"),
        F.sum(discount).alias("freed"),
        map_from_entries(collect_list(discounted)).alias("kept"),
    )
    shares = transform_values(
        "kept", lambda _, discounted_count: discounted_count / col("total")
    )
    backoff = col("freed") / col("total")
    return materialize_to_parquet(
        contexts.select("n", "context", backoff.alias("backoff"), shares.alias("share"))
    )


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate one order's three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * base * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def ngram_probabilities(model: DataFrame, ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the `probability` of the last byte of each distinct `gram`, given the preceding bytes."""
    suffixes = (
        _suffixes(ngrams.select("gram"), order)
        .distinct()
        .withColumn("context", _context())
    )
    share = try_element_at("share", _last_bytes(lit(1)).cast("short"))
    terms = suffixes.join(model, ["n", "context"], "left").select(
        "n",
        "gram",
        coalesce(share, lit(0.0)).alias("share"),
        coalesce("backoff", lit(1.0)).alias("backoff"),
    )
    terms = materialize_to_parquet(terms)

    def interpolate(df: DataFrame, lower_order_prob: Column) -> DataFrame:
        return df.select(
            "gram",
            (col("share") + col("backoff") * lower_order_prob).alias("probability"),
        )

    def interpolate_order(lower_order: DataFrame, n: int) -> DataFrame:
        order_terms = terms.filter(col("n") == n).withColumn(
            "suffix", _last_bytes(lit(n - 1))
        )
        lower_order = lower_order.toDF("suffix", "shorter")
        # Unigrams and bigrams are safe to broadcast: there are at most 65,536 byte bigrams.
        return interpolate(
            order_terms.join(
                broadcast(lower_order) if n <= 3 else lower_order, "suffix"
            ),
            col("shorter"),
        )

    return reduce(
        interpolate_order,
        range(2, order + 1),
        interpolate(terms.filter(col("n") == 1), lit(1 / 256)),
    )


def _adjusted_counts(occurrences: DataFrame, order: int) -> DataFrame:
    """Compute the Kneser-Ney adjusted `count` of every `gram` at each order `n`.

    N-grams at the start of a text have no preceding byte, so they keep their occurrence counts.
    """
    raw_counts = materialize_to_parquet(
        _suffixes(occurrences, order)
        .groupBy("n", "gram")
        .agg(F.sum("count").alias("count"))
    )
    lower_order = raw_counts.filter(col("n") > 1).withColumns(
        {"n": col("n") - 1, "gram": _last_bytes(col("n") - 1)}
    )
    at_start = call_function("shiftright", col("gram"), 8 * (col("n") - 1)) == START
    continuations = F.sum(when(at_start, col("count")).otherwise(1)).alias("count")
    return raw_counts.filter(col("n") == order).unionByName(
        lower_order.groupBy("n", "gram").agg(continuations)
    )


def _suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    all_orders = ngrams.withColumn("n", explode(sequence(lit(1), lit(order))))
    return all_orders.withColumn("gram", _last_bytes(col("n")))


def _last_bytes(n: Column) -> Column:
    return col("gram").bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), 8 * n) - 1
    )


def _context() -> Column:
    return shiftright("gram", 8).alias("context")
