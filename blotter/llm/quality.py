"""Filter documents by perplexity under a Kneser-Ney model trained on trusted text.

Each distinct n-gram in the corpus is joined with the sharded model to get its probability, and the results are joined
back to the documents. N-grams above a set frequency would be hot keys in that join, so their costs are broadcast and
summed map-side instead. Costs (negative log probabilities) are summed as integers, so the split doesn't affect results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    struct,
    when,
)
from pyspark.sql.types import StructType

from blotter.llm.documents import (
    with_text_join_hint,
    distinct_texts,
    to_keyed_utf8,
    read_corpus_table,
    exclude_documents,
)
from blotter.llm.kneser_ney import fit_model, ngram_probabilities
from blotter.llm.ngrams import count_ngrams, iter_ngram_batches
from blotter.operators.joins import broadcast_if_small
from blotter.sources.workspace import materialize_to_parquet

_COST_PER_NAT = 10**6
# Quantiles are computed on log perplexity, rounded up into this many histogram buckets per nat.
_STEPS_PER_NAT = 1_000


def document_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    order: int = 5,
    quantile: float = 0.5,
    margin: float = 1.5,
) -> DataFrame:
    """Score every document against those labelled as good, and flag whether it passes its language's threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, read_trusted_documents(spark, data_dir), order, quantile, margin
    )
    return scored_df.select(
        "doc.doc_id", "lang", "n_bytes", "perplexity", "percentile", "threshold", "kept"
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in `data_dir` that have a good-quality label not flagged as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = labels.where(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return read_corpus_table(spark, data_dir, "documents").join(
        with_text_join_hint(trusted_ids), "doc_id", "left_semi"
    )


def drop_low_quality(docs: DataFrame, trusted_docs: DataFrame, **options) -> DataFrame:
    """Drop the documents that `score_quality` rejects, leaving the remaining rows unchanged."""
    return exclude_documents(
        docs, score_quality(docs, trusted_docs, **options).where(~col("kept"))
    )


def score_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    order: int = 5,
    quantile: float = 0.5,
    margin: float = 1.5,
) -> DataFrame:
    """Return `compute_perplexities` output with a per-language `percentile` (0 to 1), `threshold` and `kept` flag.

    The threshold is `margin` times the perplexity at `quantile` over the language's distinct texts, so duplicates
    affect neither thresholds nor percentiles. A null language forms its own group. A margin of 1 always drops the
    worst-scoring fraction, even in a clean corpus. A larger margin drops only outliers, provided the quantile falls
    among clean texts, as the median does when most are clean. Tied texts are kept or dropped together. Null or empty
    text has a null perplexity and isn't kept. Without trusted text, every non-empty text scores 256 and is kept.

    Trusted texts are deduplicated before training, so the model can't memorise repeated ones. Every row is scored.
    """
    if not 0 < quantile <= 1:
        raise ValueError("The quantile must be above 0 and at most 1")
    scores = materialize_to_parquet(
        compute_perplexities(
            docs, fit_model(distinct_texts(trusted_docs), order), order
        )
    )
    bucket = ceil(log("perplexity") * _STEPS_PER_NAT)
    scores = scores.withColumns({"language": struct("lang"), "step": bucket})

    language_window = Window.partitionBy("language")
    texts = (
        scores.where(isnotnull("step")).select("language", "step", "doc.tag").distinct()
    )
    histogram = texts.groupBy("language", "step").agg(count("*").alias("texts"))
    percentile = F.sum("texts").over(language_window.orderBy("step")) / F.sum(
        "texts"
    ).over(language_window)
    quantile_bucket = F.min(when(col("percentile") >= quantile, col("step"))).over(
        language_window
    )
    thresholds = histogram.withColumn("percentile", percentile).select(
        "language",
        "step",
        "percentile",
        (exp(quantile_bucket / _STEPS_PER_NAT) * margin).alias("threshold"),
    )
    with_thresholds_df = scores.join(
        broadcast_if_small(materialize_to_parquet(thresholds)),
        ["language", "step"],
        "left",
    )
    passes_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    return with_thresholds_df.drop("language", "step").withColumn(
        "kept", passes_threshold
    )


def compute_perplexities(
    docs: DataFrame, model: DataFrame, order: int, max_common_ngrams: int = 2_000_000
) -> DataFrame:
    """Return one row per `doc` and `lang` with `repeats`, `n_bytes` and per-byte `perplexity` (end marker included).

    An n-gram is treated as common and broadcast if its relative frequency is at least 1 / `max_common_ngrams`, which
    caps the broadcast at that many n-grams. Empty input returns no rows.
    """
    texts = to_keyed_utf8(docs, col("lang").cast("string"))
    counts = materialize_to_parquet(count_ngrams(texts, order))
    cost = F.round(-log("probability") * _COST_PER_NAT).cast("long").alias("cost")
    costs = materialize_to_parquet(
        counts.join(ngram_probabilities(model, counts, order), "gram").select(
            "gram", "count", cost
        )
    )

    is_common = (
        col("count") >= (counts.agg(F.sum("count")).first()[0] or 0) / max_common_ngrams
    )
    common = costs.where(is_common).select("gram", "cost").toArrow()
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common.columns]
    )
    schema = StructType(
        [
            *texts.drop("utf8").schema,
            *StructType.fromDDL("gram long, times long, summed long"),
        ]
    )
    occurrences = texts.mapInArrow(
        partial(_sum_common_ngram_costs, order=order, common=broadcast_costs), schema
    )

    with_costs_df = occurrences.join(
        costs.where(~is_common).select("gram", "cost"), "gram", "left"
    )
    totals = with_costs_df.groupBy("doc", "lang").agg(
        count("summed").alias("repeats"),
        F.sum("times").alias("grams"),
        F.sum(coalesce("summed", col("times") * col("cost"))).alias("cost"),
    )
    n_bytes = (col("grams") / col("repeats") - 1).cast("long")
    perplexity = when(n_bytes > 0, exp(col("cost") / col("grams") / _COST_PER_NAT))
    return totals.select(
        "doc",
        "lang",
        "repeats",
        n_bytes.alias("n_bytes"),
        perplexity.alias("perplexity"),
    )


def _sum_common_ngram_costs(
    batches: Iterator[pa.RecordBatch], order: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each text, yield a row per rare `gram` and a `summed` cost row for common ones, with counts in `times`."""
    lookup = pd.Index(common.value[0])
    costs = np.append(common.value[1], 0)
    for batch in batches:
        keys = batch.drop_columns("utf8")
        cost_sums, common_counts = np.zeros((2, len(batch)), np.int64)
        for grams, starts, text_indices in iter_ngram_batches(
            (text.as_py() for text in batch["utf8"]), order
        ):
            lookup_indices = lookup.get_indexer(grams)
            np.add.at(
                cost_sums, text_indices, np.add.reduceat(costs[lookup_indices], starts)
            )
            np.add.at(
                common_counts,
                text_indices,
                np.add.reduceat(lookup_indices >= 0, starts, dtype=np.int64),
            )
            rare_indices = np.flatnonzero(lookup_indices < 0)
            occurrences = pa.table(
                {
                    "owner": text_indices[
                        np.searchsorted(starts, rare_indices, "right") - 1
                    ],
                    "gram": grams[rare_indices],
                }
            )
            rare_counts = occurrences.group_by(
                ["owner", "gram"], use_threads=False
            ).aggregate([([], "count_all")])
            for rare_batch in rare_counts.to_batches():
                null_sums = pa.nulls(len(rare_batch), pa.int64())
                yield _build_ngram_batch(
                    keys.take(rare_batch["owner"]),
                    rare_batch["gram"],
                    rare_batch["count_all"],
                    null_sums,
                )
        # Negative join keys match no n-gram and, unlike nulls, spread across partitions, which avoids skew.
        yield _build_ngram_batch(
            keys,
            pa.array(-1 - np.arange(len(batch))),
            pa.array(common_counts),
            pa.array(cost_sums),
        )


def _build_ngram_batch(
    keys: pa.RecordBatch, grams: pa.Array, counts: pa.Array, cost_sums: pa.Array
) -> pa.RecordBatch:
    return (
        keys.append_column("gram", grams)
        .append_column("times", counts)
        .append_column("summed", cost_sums)
    )
