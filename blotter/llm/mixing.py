"""Weighted source mixing using Pareto order sampling (Rosén, 1997).

A source whose target is 1.3 times its size contributes every document once, and the remaining 0.3 is sampled. Each
document gets an inclusion probability p proportional to its importance; those that reach 1 are always selected. The
rest are ranked by the odds of a uniform random number divided by the odds of p, and selected in ascending rank order.
The sample size is fixed in words: selection stops where the running total is closest to the target.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blotter.llm.documents import (
    with_text_join_hint,
    document_key,
    read_corpus_table,
    text_or_empty,
)
from blotter.llm.words import WORD_PATTERN
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import first_per_key, number_rows, running_total
from blotter.sources.workspace import materialize_to_parquet

# Weights keyed by source, or a sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]
DEFAULT_WEIGHTS = (3.0, 1.0, 2.0)

# Importance is bucketed on a log2 scale to bound the rows per source needed to compute inclusion probabilities.
_BUCKETS_PER_DOUBLING = 8


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to a weighted source mix, along with its source's target."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        weights,
        budget,
        max_copies,
        seed=seed,
    )
    selected_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        selected_words,
        "source",
        "copies",
        "probability",
    )


def mix_sources(
    docs: DataFrame, weights: Weights = DEFAULT_WEIGHTS, **options
) -> DataFrame:
    """Resample the original rows according to `plan_mix`, using one representative row per document and source."""
    plan = plan_mix(docs, weights, **options).select(
        "doc", _source_join_key(), "repeats", "copies"
    )
    selected = materialize_to_parquet(plan.filter(col("copies") > 0))
    join_keys = ["doc", "origin"]
    rows = docs.select(
        document_key(), _source_join_key(), struct("*").alias("row")
    ).join(with_text_join_hint(selected), join_keys)
    if not selected.filter(col("repeats") > 1).isEmpty():
        deduplicated = first_per_key(
            rows.filter(col("repeats") > 1),
            join_keys,
            [xxhash64(col("row").cast("string"))],
        )
        rows = rows.filter(col("repeats") == 1).union(deduplicated)
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `doc` and `source` with the number of `copies` to include in the mix.

    `budget` times the total word count is allocated to the sources by weight. Each `target` is capped at `max_copies`
    times the `source_size`, and the excess is redistributed. A source deviates from its target by at most half a
    document. The output also includes the document's `size` in words, its `repeats`, and its `probability` of being
    sampled in addition to the full copies of its source.

    `importance` is a column expression over `docs` and defaults to document size, so long documents are always selected
    and the cutoff falls on a short one. Null, non-positive and non-finite values get negligible importance. Null is a
    valid source, and sources without a weight contribute nothing. Null and empty texts have size 0 and get only the
    full copies. Every duplicate row is counted. The random draw depends only on the seed and the document, so results
    are deterministic regardless of partitioning. Empty input returns no rows.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget can't be negative, and at least one copy must be allowed"
        )
    doc_stats = materialize_to_parquet(_compute_document_stats(docs, importance))
    buckets = materialize_to_parquet(
        doc_stats.groupBy("origin", "importance").agg(F.sum("words").alias("words"))
    )
    sources = materialize_to_parquet(
        _with_weights(
            buckets.groupBy("origin").agg(F.sum("words").alias("source_size")), weights
        )
    )
    quotas = materialize_to_parquet(
        _with_sampling_rates(_with_targets(sources, budget, max_copies), buckets)
    )

    probability = least(col("rate") * col("importance"), lit(1.0))
    candidates = doc_stats.join(broadcast_if_small(quotas), "origin").withColumn(
        "probability", probability
    )
    ranked = running_total(
        candidates.withColumn("rank", _pareto_rank(seed)),
        "origin",
        ["rank", "doc"],
        "words",
    )
    copies_to_target = F.round(
        try_divide(col("to_sample") - col("total_before"), "size")
    ).cast("long")
    sampled_copies = least(greatest(copies_to_target, lit(0)), "repeats")
    copies = (col("whole_copies") * col("repeats") + sampled_copies).alias("copies")
    return ranked.select(
        "doc",
        "origin.source",
        "size",
        "repeats",
        "source_size",
        "target",
        "probability",
        copies,
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_document_stats(docs: DataFrame, importance: Column | None) -> DataFrame:
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    )
    custom_importance = (
        (lit(None) if importance is None else importance).cast("double").alias("given")
    )
    rows = docs.select(
        document_key(), _source_join_key(), word_count, custom_importance
    )
    doc_stats = rows.groupBy("doc", "origin", "size").agg(
        count("*").alias("repeats"), F.max("given").alias("given")
    )
    raw_importance = col("size" if importance is None else "given")
    log2_importance = log2(
        when(raw_importance.between(1e-30, 1e30), raw_importance).otherwise(1e-30)
    )
    bucketed = F.pow(
        2.0, F.round(log2_importance * _BUCKETS_PER_DOUBLING) / _BUCKETS_PER_DOUBLING
    )
    return doc_stats.withColumns(
        {"importance": bucketed, "words": col("size") * col("repeats")}
    ).drop("given")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "A mix needs weights, and they must be finite and not negative"
        )
    if isinstance(weights, Mapping):
        weight_lookup = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return sources.join(
            weight_lookup.select(_source_join_key(), "weight"), "origin", "left"
        ).fillna(0.0, "weight")
    numbered = number_rows(sources, [col("origin.source").asc_nulls_last()])
    return numbered.withColumn(
        "weight", get(lit(values), ((col("position") - 1) % len(values)).cast("int"))
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate a `target` word count to each source by water-filling.

    The words per unit of weight increase until the budget is exhausted or every source is capped.
    """
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= cap)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * level, cap).alias("target"),
            )
        level = next_level


def _with_sampling_rates(targets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each target into `whole_copies` and words `to_sample`, and solve for the sampling `rate`.

    With probabilities min(1, rate * importance), the expected word count is the minimum of several linear functions of
    the rate, one per number of buckets with probability 1. The solution is therefore the largest of the rates at which
    these functions reach `to_sample`.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = targets.withColumns(
        {
            "whole_copies": whole_copies,
            "to_sample": col("target") - whole_copies * col("source_size"),
        }
    )
    window = Window.partitionBy("origin").orderBy("importance")
    guaranteed_words = col("source_size") - F.sum("words").over(window)
    rate = try_divide(
        col("to_sample") - guaranteed_words,
        F.sum(col("words") * col("importance")).over(window),
    )
    candidate_rates = buckets.join(quotas, "origin").withColumn("rate", rate)
    return candidate_rates.groupBy(*quotas.columns).agg(
        greatest(F.max("rate"), lit(0.0)).alias("rate")
    )


def _pareto_rank(seed: int) -> Column:
    """Return the odds of a uniform draw divided by the inclusion odds: 0 for probability 1, and infinity for 0."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc"), 12) + 0.5) / 2**52
    odds_ratio = try_divide(
        uniform * (1 - col("probability")), (1 - uniform) * col("probability")
    )
    return coalesce(odds_ratio, lit(math.inf))
