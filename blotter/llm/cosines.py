"""Exact top-k cosine similarity search over the vectors in a single task."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Vectors = pa.Table | pa.RecordBatch
# Query indices, paired with the indices of the candidates to compare each of those queries against.
CandidateBlock = tuple[np.ndarray, np.ndarray]

NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Matrix product rounding depends on position, so candidates within this tolerance of the top k are rescored pairwise.
_ROUNDING_TOLERANCE = 1e-12
_MAX_BLOCK_ELEMENTS = 2**19


def top_k_by_cosine(
    query_rows: Vectors,
    candidate_rows: Vectors,
    k: int,
    candidate_blocks: Iterable[CandidateBlock] | None = None,
) -> pa.RecordBatch:
    """Return each query's k nearest neighbours, excluding itself and breaking ties by `vec_id`.

    `candidate_blocks` restricts which pairs are compared. By default, every query is compared with every candidate.
    """
    if not len(query_rows) or not len(candidate_rows):
        return pa.RecordBatch.from_pylist([], NEIGHBOURS_SCHEMA)
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    queries = _as_matrix(query_rows)
    candidates = _as_matrix(candidate_rows)
    best_ids = np.zeros((len(query_rows), k), np.int64)
    best_scores = np.full((len(query_rows), k), -np.inf)
    for query_indices, candidate_indices in (
        [(np.arange(len(query_rows)), np.arange(len(candidate_rows)))]
        if candidate_blocks is None
        else candidate_blocks
    ):
        normalised_candidates = _l2_normalise(candidates[candidate_indices])
        for block in _split_into_blocks(query_indices, len(candidate_indices)):
            is_not_self = query_ids[block, None] != candidate_ids[candidate_indices]
            approx_scores = np.where(
                is_not_self,
                _l2_normalise(queries[block]) @ normalised_candidates.T,
                -np.inf,
            )
            threshold = np.partition(
                np.hstack([best_scores[block], approx_scores]), -k, axis=1
            )[:, [-k]]
            row_indices, col_indices = np.nonzero(
                is_not_self & (approx_scores >= threshold - _ROUNDING_TOLERANCE)
            )
            scores = _cosine_similarities(
                queries,
                candidates,
                np.column_stack([block[row_indices], candidate_indices[col_indices]]),
            )
            scored_candidates = (
                row_indices,
                candidate_ids[candidate_indices[col_indices]],
                scores,
            )
            best_ids[block], best_scores[block] = _merge_top_k(
                best_ids[block], best_scores[block], *scored_candidates
            )
    is_filled = np.isfinite(best_scores)
    return pa.record_batch(
        [
            query_ids.repeat(is_filled.sum(axis=1)),
            best_ids[is_filled],
            best_scores[is_filled],
        ],
        NEIGHBOURS_SCHEMA,
    )


def unit_vectors(rows: Vectors) -> np.ndarray:
    """Return the L2-normalised `embedding` of each row."""
    return _l2_normalise(_as_matrix(rows))


def _merge_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    row_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge scored candidates into the top-k ID and score matrices. `row_indices` gives each candidate's query row."""
    all_rows = np.arange(len(best_ids))
    k = best_ids.shape[1]
    row_indices = np.append(all_rows.repeat(k), row_indices)
    ids = np.append(best_ids, ids)
    scores = np.append(best_scores, scores)
    order = np.lexsort([ids, -scores, row_indices])
    top_k_indices = order[
        np.searchsorted(row_indices[order], all_rows)[:, None] + np.arange(k)
    ]
    return ids[top_k_indices], scores[top_k_indices]


def _cosine_similarities(
    queries: np.ndarray, candidates: np.ndarray, index_pairs: np.ndarray
) -> np.ndarray:
    vector_pairs = (
        (queries[block[:, 0]], candidates[block[:, 1]])
        for block in _split_into_blocks(index_pairs, candidates.shape[1])
    )
    return np.concatenate(
        [[], *((a * b).sum(axis=1) / (_norms(a) * _norms(b)) for a, b in vector_pairs)]
    )


def _split_into_blocks(items: np.ndarray, elements_per_item: int) -> list[np.ndarray]:
    block_size = math.ceil(_MAX_BLOCK_ELEMENTS / elements_per_item)
    return [
        items[start : start + block_size] for start in range(0, len(items), block_size)
    ]


def _as_matrix(rows: Vectors) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .reshape(len(rows), -1)
        .astype(np.float64)
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]
