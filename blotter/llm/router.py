"""Learned space partitioning for nearest-neighbour search on unit vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions with a small edge cut. A softmax classifier then
generalises that partitioning from the sample to the whole space. This is done at two levels: once to split the space
into regions, and once per region, on a separate sample, to split it into partitions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_GRAPH_BLOCK, _GRAPH_NEIGHBOURS = 256, 10
_MIN_GAIN_NATS = 0.005


@dataclass(frozen=True)
class Classifier:
    """A softmax classifier that maps unit vectors to partitions. The last row of `weights` is the bias."""

    weights: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's unnormalised log-probabilities over the partitions."""
        return vectors @ self.weights[:-1] + self.weights[-1]


@dataclass(frozen=True)
class Router:
    """A two-level router: `regions` predicts the region, and `within` holds one partition classifier per region.

    Partition ids are assigned consecutively in region order.
    """

    regions: Classifier
    within: Sequence[Classifier]

    @property
    def dimension(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.regions.weights) - 1

    @property
    def partitions(self) -> int:
        """The total number of partitions across all regions."""
        return sum(classifier.weights.shape[1] for classifier in self.within)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        region_ids = self.regions.logits(vectors).argmax(axis=1)
        labels = np.empty(len(vectors), np.int32)
        offset = 0
        for region, classifier in enumerate(self.within):
            in_region = region_ids == region
            labels[in_region] = offset + classifier.logits(vectors[in_region]).argmax(
                axis=1
            )
            offset += classifier.weights.shape[1]
        return labels

    def turns(self, vectors: np.ndarray) -> np.ndarray:
        """Return the rank of every partition for each vector, where rank 0 is the most probable."""
        per_region = zip(self.regions.logits(vectors).T, self.within)
        scores = np.hstack(
            [
                logit[:, None] + _log_softmax(model.logits(vectors))
                for logit, model in per_region
            ]
        )
        return np.argsort(-scores, axis=1, kind="stable").argsort(axis=1)


def fit_classifier(
    sample: np.ndarray, num_parts: int, spark: SparkSession | None = None, seed: int = 0
) -> Classifier:
    """Learn balanced partitions from a sample of unit vectors, building the k-NN graph on Spark if `spark` is given."""
    sample = sample.astype(np.float32)
    rng = np.random.default_rng(seed)
    if num_parts == 1:
        return Classifier(np.zeros((sample.shape[1] + 1, 1), np.float32))
    graph = (
        _build_knn_graph_local(sample)
        if spark is None
        else _build_knn_graph_distributed(spark, sample)
    )
    labels = balanced_partition(graph, _bisect(sample, num_parts), num_parts, rng)
    # Train on soft labels: a query needs the partitions of all its neighbours, not just its own.
    targets = (
        _count_votes(
            np.arange(len(sample)).repeat(graph.shape[1]),
            labels[graph.ravel()],
            num_parts,
        )
        / graph.shape[1]
    )
    return _fit_softmax(sample, targets, rng)


def balanced_partition(
    graph: np.ndarray,
    labels: np.ndarray,
    num_parts: int,
    rng: np.random.Generator,
    imbalance: float = 0.1,
) -> np.ndarray:
    """Greedily move nodes between partitions to reduce the edge cut, keeping partition sizes within `imbalance`."""
    num_nodes, labels = len(graph), labels.copy()
    edges = np.stack([np.arange(num_nodes).repeat(graph.shape[1]), graph.ravel()])
    edges = edges[:, edges[0] != edges[1]]
    source, target = np.concatenate([edges, edges[::-1]], axis=1)
    neighbours = np.split(
        target[np.argsort(source)],
        np.cumsum(np.bincount(source, minlength=num_nodes))[:-1],
    )
    votes = _count_votes(source, labels[target], num_parts, num_nodes)
    sizes = np.bincount(labels, minlength=num_parts)
    min_size = math.floor(num_nodes / num_parts * (1 - imbalance))
    max_size = math.ceil(num_nodes / num_parts * (1 + imbalance))

    # Every move strictly reduces the edge cut, so the loop terminates.
    moved = True
    while moved:
        moved = False
        for node in rng.permutation(
            np.flatnonzero(votes.max(axis=1) > votes[np.arange(num_nodes), labels])
        ):
            old = labels[node]
            new = np.argmax(votes[node] * (sizes < max_size))
            if (
                sizes[old] > min_size
                and sizes[new] < max_size
                and votes[node, new] > votes[node, old]
            ):
                labels[node], moved = new, True
                sizes[[old, new]] += (-1, 1)
                np.add.at(votes, (neighbours[node][:, None], [old, new]), (-1, 1))
    return labels


def _build_knn_block(sample: np.ndarray, start: int) -> np.ndarray:
    """Return the nearest-neighbour indices for each vector in one block of the sample, including the vector itself."""
    degree = min(_GRAPH_NEIGHBOURS + 1, len(sample))
    return np.argpartition(
        -sample[start : start + _GRAPH_BLOCK] @ sample.T, degree - 1, axis=1
    )[:, :degree].copy()


def _build_knn_graph_local(sample: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            _build_knn_block(sample, start)
            for start in range(0, len(sample), _GRAPH_BLOCK)
        ]
    )


def _build_knn_graph_distributed(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    sample_bc = spark.sparkContext.broadcast(sample)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            yield pa.record_batch(
                {
                    "start": [start],
                    "nearest": [_build_knn_block(sample_bc.value, start).ravel()],
                }
            )

    blocks = spark.range(0, len(sample), _GRAPH_BLOCK).mapInArrow(
        search_blocks, "start long, nearest array<long>"
    )
    sorted_blocks = blocks.toArrow().sort_by("start")["nearest"].combine_chunks()
    return sorted_blocks.flatten().to_numpy().reshape(len(sample), -1)


def _bisect(vectors: np.ndarray, num_parts: int) -> np.ndarray:
    """Build equal-sized initial partitions by recursive bisection along the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if num_parts > 1 and len(vectors):
        centred = vectors - vectors.mean(axis=0)
        principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        low, high = np.split(
            np.argsort(centred @ principal_axis, kind="stable"),
            [len(vectors) * (num_parts // 2) // num_parts],
        )
        labels[low] = _bisect(vectors[low], num_parts // 2)
        labels[high] = (
            _bisect(vectors[high], num_parts - num_parts // 2) + num_parts // 2
        )
    return labels


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, num_parts: int, num_nodes: int | None = None
) -> np.ndarray:
    votes = np.zeros((num_nodes or nodes.max() + 1, num_parts), np.float32)
    np.add.at(votes, (nodes, labels), 1)
    return votes


def _fit_softmax(
    vectors: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Classifier:
    """Minimise cross-entropy with AdaGrad until an epoch improves the loss by less than `_MIN_GAIN_NATS`."""
    inputs = np.column_stack([vectors, np.full(len(vectors), 1, np.float32)])
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-8)
    prev_loss = math.inf
    while True:
        loss = 0.0
        for batch in np.array_split(
            rng.permutation(len(inputs)), math.ceil(len(inputs) / 512)
        ):
            log_probs = _log_softmax(inputs[batch] @ weights)
            loss -= float((targets[batch] * log_probs).sum()) / len(inputs)
            gradient = (
                inputs[batch].T @ (np.exp(log_probs) - targets[batch]) / len(batch)
            )
            squared_grad_sum += gradient**2
            weights -= gradient / np.sqrt(squared_grad_sum)
        if prev_loss - loss < _MIN_GAIN_NATS:
            return Classifier(weights)
        prev_loss = loss


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
