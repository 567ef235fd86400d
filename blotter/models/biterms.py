"""The biterm topic model (Yan, Guo, Lan and Cheng, WWW 2013), fitted to a table of co-occurrence counts.

The counts stay on the executors as a sparse table, and each iteration makes one pass over it. Only the model, one
weight per item and topic, is broadcast and aggregated back on the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.workspace import checkpoint

# Pseudocount added to every item in every topic.
_ITEM_PRIOR = 0.01

# Initialisation settings: smoothing iterations, candidate seed items per topic, and softmax inverse temperature.
_SMOOTHING_STEPS = 12
_SEED_TRIALS = 50
_SHARPNESS = 8


def fit_topics(
    pairs: DataFrame,
    num_items: int,
    num_topics: int,
    seed: int,
    tolerance: float = 5e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the topic proportions and an item-by-topic matrix of P(item | topic).

    `pairs` has one row per pair, with item indices `a` and `b` and their co-occurrence count `together`.
    Expectation-maximisation runs until the log-likelihood improves by less than `tolerance` per occurrence.
    """
    symmetric_pairs = pairs.select("a", "b", "together").union(
        pairs.select("b", "a", "together")
    )
    pairs = checkpoint(symmetric_pairs.repartition("a").sortWithinPartitions("a", "b"))
    occurrences = pairs.agg(F.sum("together")).first()[0] or 1
    counts = (
        _initial_topic_counts(pairs, num_items, num_topics, np.random.default_rng(seed))
        + _ITEM_PRIOR
    )
    log_likelihood = -np.inf
    while True:
        topic_probs = counts.sum(axis=0) / counts.sum()
        item_probs = counts / counts.sum(axis=0)
        sums = _sum_by_item(
            pairs,
            item_probs * np.sqrt(topic_probs),
            _responsibilities_and_likelihood,
            num_topics + 1,
        )
        if sums[:, -1].sum() - log_likelihood < tolerance * occurrences:
            return topic_probs, item_probs
        counts = sums[:, :-1] + _ITEM_PRIOR
        log_likelihood = sums[:, -1].sum()


def _responsibilities_and_likelihood(of_a: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    pair_probs = (of_a * of_b).sum(axis=1, keepdims=True)
    return np.hstack([of_a * of_b / pair_probs, np.log(pair_probs)])


def _initial_topic_counts(
    pairs: DataFrame, num_items: int, num_topics: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise the item-topic counts so that even a small, isolated cluster of items gets a topic.

    Random vectors are smoothed over the co-occurrence graph until related items point in similar directions.
    Well-separated seeds are then chosen as in k-means++, and items are soft-assigned to them by cosine similarity.
    """
    vectors = rng.normal(size=(num_items, 2 * num_topics + 8))
    for _ in range(_SMOOTHING_STEPS):
        augmented = np.column_stack([vectors, np.ones(num_items)])
        sums = _sum_by_item(pairs, augmented, lambda _, of_b: of_b, augmented.shape[1])
        degrees = sums[:, -1] + _ITEM_PRIOR
        vectors = (vectors + sums[:, :-1] / degrees[:, None]) / 2
    vectors -= degrees @ vectors / degrees.sum()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12

    max_similarity = np.full(num_items, -1.0)
    seeds = []
    for _ in range(num_topics):
        sampling_weights = degrees * (1 - max_similarity) ** 2 + 1e-12
        candidates = rng.choice(
            num_items, _SEED_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        candidate_similarities = np.maximum(
            max_similarity[:, None], vectors @ vectors[candidates].T
        )
        best = (degrees @ (1 - candidate_similarities) ** 2).argmin()
        max_similarity = candidate_similarities[:, best]
        seeds = [*seeds, candidates[best]]
    affinities = np.exp(_SHARPNESS * vectors @ vectors[seeds].T)
    return affinities / affinities.sum(axis=1, keepdims=True) * degrees[:, None]


def _sum_by_item(
    pairs: DataFrame,
    vectors: np.ndarray,
    pair_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    width: int,
) -> np.ndarray:
    """For each item `a`, sum `pair_fn(vectors[a], vectors[b])` over its pairs, weighted by co-occurrence count."""
    vectors_bc = pairs.sparkSession.sparkContext.broadcast(vectors)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, counts = (column.to_numpy() for column in batch.columns)
            group_starts = np.flatnonzero(np.diff(a, prepend=-1))
            sums = np.add.reduceat(
                pair_fn(vectors_bc.value[a], vectors_bc.value[b]) * counts[:, None],
                group_starts,
            )
            sums_array = pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, width), sums.ravel()
            )
            yield pa.record_batch({"a": a[group_starts], "sums": sums_array})

    partials = pairs.mapInArrow(sum_batches, "a long, sums array<double>").toArrow()
    vectors_bc.destroy()
    totals = np.zeros((len(vectors), width))
    np.add.at(
        totals,
        partials["a"].to_numpy(),
        partials["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width),
    )
    return totals
