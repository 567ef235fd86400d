"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

Each vector is indexed under the partition that the router ranks highest. A query probes its top-ranked partitions,
whose vectors are reranked exactly. The number of probes is calibrated against a brute-force search on a sample of the
queries: the smallest number that reaches the target recall on that sample is used for all queries.

Consecutive partitions are grouped into a *bundle*, so a query is shuffled once per bundle, not once per partition.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from blotter.llm.cosines import (
    NEIGHBOURS_SCHEMA,
    CandidateBlock,
    top_k_by_cosine,
    unit_vectors,
)
from blotter.llm.documents import read_corpus_table
from blotter.llm.router import Classifier, Router, fit_classifier
from blotter.operators.ranking import first_per_key, top_per_group
from blotter.session import get_shuffle_partitions
from blotter.sources.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

_NEIGHBOURS_SPARK_SCHEMA = from_arrow_schema(NEIGHBOURS_SCHEMA)
_ROUTING_BATCH_SIZE = 128
# Partitions are balanced, so one that exceeds this multiple of the mean size likely contains duplicate vectors.
_PARTITION_SKEW_FACTOR = 4


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` (`vec_id`, `embedding`, `partition`), their router, and the row count of each partition."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    recall: float = 0.95,
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of `query_every`, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.where(col("vec_id") % query_every == 0), k, recall
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, partition_rows: int = 128
) -> VectorIndex | None:
    """Build an index over the valid (`vec_id`, `embedding`) rows, or return None if there are none.

    A row is invalid if its id is null, or if its vector is null, is zero, contains a null or non-finite value, or
    doesn't have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.

    Each classifier is trained on at most `sample_rows` rows and has at most sqrt(`sample_rows`) classes. As the data
    grows, partitions stay at about `partition_rows` rows until there are `sample_rows` of them, and then get larger.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None
    valid_df = materialize_to_parquet(
        _deduplicate_by_id(vectors, most_common["length"])
    )
    sample = unit_vectors(_collect_sample(valid_df, sample_rows))
    region_classifier = fit_classifier(
        sample, math.isqrt(len(sample)), vectors.sparkSession
    )
    router = _fit_within_regions(
        valid_df, region_classifier, sample_rows, partition_rows
    )
    indexed_df = materialize_to_parquet(
        _with_predicted_class(valid_df, "partition", router.home)
    )
    return VectorIndex(
        indexed_df,
        router,
        _count_rows_per_class(indexed_df, "partition", router.partitions),
    )


def search(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    measured_queries: int = 500,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each query's approximate top k as `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Self-matches are excluded, and ties go to the smaller id. A query always probes enough partitions to return k
    results, or as many as exist. Each row also reports the number of `probes` and the `measured_recall`, computed on
    at most `measured_queries` queries. Queries that fail the index's validation return no rows, and the result is
    empty if `index` is None. A large bundle is split into shards and its queries into groups, so that a task holds
    about `block_bytes` of each.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    spark = queries.sparkSession
    if index is not None:
        queries = materialize_to_parquet(
            _deduplicate_by_id(queries, index.router.dimension)
        )
    if index is None or queries.isEmpty():
        candidates = spark.createDataFrame([], _NEIGHBOURS_SPARK_SCHEMA)
        n_probes = 0
        measured_recall = 1.0
    else:
        block_rows = math.ceil(block_bytes / 8 / index.router.dimension)
        index = _prune_duplicate_vectors(index, k, block_rows)
        n_probes, measured_recall = _probes_for_recall(
            index, _collect_sample(queries, measured_queries), k, recall
        )
        log.info(
            "Visiting %d of %d partitions, for a measured recall of %.3f",
            n_probes,
            len(index.sizes),
            measured_recall,
        )
        partition_to_bundle = _group_partitions(
            index.sizes,
            min(block_rows / 2, index.sizes.sum() / get_shuffle_partitions(spark)),
        )
        candidates = _rerank(
            index,
            partition_to_bundle,
            _route_queries(index, partition_to_bundle, queries, n_probes, k + 1),
            k,
            block_rows,
        )
    metric_cols = lit(n_probes).alias("probes"), lit(measured_recall).alias(
        "measured_recall"
    )
    return _top_k_per_query(candidates, k).select(
        "query_id", "rank", "vec_id", "score", *metric_cols
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    df = vectors.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id")
    )
    return df.where(
        squared_norm.between(np.finfo(float).tiny.item(), np.finfo(float).max.item())
    )


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    return first_per_key(
        _filter_valid_vectors(vectors).where(size("embedding") == dimension),
        ["vec_id"],
        ["embedding"],
    )


def _oversample(df: DataFrame, total_rows: Column | int, sample_size: int) -> DataFrame:
    """Sample about twice `sample_size` rows, adding a deterministic `draw` column hashed from the id."""
    return df.withColumn("draw", pmod(xxhash64("vec_id"), total_rows)).where(
        col("draw") < 2 * sample_size + 64
    )


def _collect_sample(materialized_df: DataFrame, sample_size: int) -> pa.Table:
    """Collect `sample_size` rows chosen by id hash, or all rows if there are fewer."""
    return (
        _oversample(materialized_df, materialized_df.count(), sample_size)
        .orderBy("draw", "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _with_predicted_class(
    df: DataFrame, output_col: str, classify: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a column with the class that `classify` predicts for each row's unit vector."""

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                output_col, pa.array(classify(unit_vectors(batch)), pa.int32())
            )

    return df.mapInArrow(
        classify_batches, StructType([*df.schema]).add(output_col, IntegerType())
    )


def _count_rows_per_class(df: DataFrame, class_col: str, n_classes: int) -> np.ndarray:
    counts = dict(df.groupBy(class_col).count().collect())
    return np.array([counts.get(class_id, 0) for class_id in range(n_classes)])


def _with_lookup_columns(
    df: DataFrame, index_col: str, **arrays: np.ndarray
) -> DataFrame:
    """Add a column per array by a broadcast join on `index_col`. Array lengths are bounded by the partition count."""
    entries = pa.table(arrays)
    lookup_table = entries.append_column(
        index_col, pa.array(range(len(entries)), pa.int32())
    )
    return df.join(broadcast(df.sparkSession.createDataFrame(lookup_table)), index_col)


def _fit_within_regions(
    df: DataFrame, region_classifier: Classifier, sample_rows: int, partition_rows: int
) -> Router:
    """Fit a partition classifier on a sample of each region, on the executors. Empty regions are dropped."""

    def fit_region(sample: pa.Table) -> pa.Table:
        n_partitions = min(
            math.ceil(sample["size"][0].as_py() / partition_rows),
            math.isqrt(len(sample)),
        )
        classifier = fit_classifier(
            unit_vectors(sample.sort_by("vec_id")), n_partitions
        )
        return pa.table(
            {"region": sample["region"][:1], "weights": [classifier.weights.ravel()]}
        )

    n_inputs, n_regions = region_classifier.weights.shape
    assigned_df = _with_predicted_class(
        df, "region", lambda vectors: region_classifier.logits(vectors).argmax(axis=1)
    )
    with_sizes_df = _with_lookup_columns(
        assigned_df,
        "region",
        size=_count_rows_per_class(assigned_df, "region", n_regions),
    )
    # An explicit partition count stops adaptive query execution from coalescing all the training into one task.
    oversampled_df = _oversample(with_sizes_df, col("size"), sample_rows).repartition(
        get_shuffle_partitions(df.sparkSession), "region"
    )
    samples = top_per_group(
        oversampled_df, ["region"], ["draw", "vec_id"], sample_rows
    ).groupBy("region")
    fitted = (
        samples.applyInArrow(fit_region, "region int, weights array<float>")
        .toArrow()
        .sort_by("region")
    )
    partition_classifiers = [
        Classifier(weights.values.to_numpy().reshape(n_inputs, -1))
        for weights in fitted["weights"]
    ]
    return Router(
        Classifier(region_classifier.weights[:, fitted["region"].to_numpy()]),
        partition_classifiers,
    )


def _prune_duplicate_vectors(
    index: VectorIndex, k: int, block_rows: int
) -> VectorIndex:
    """Keep at most k + 1 copies of each vector in skewed partitions.

    Identical vectors tie for every query and ties go to the smaller id, so further copies can never be returned.
    Without pruning, every query near a heavily duplicated vector would be compared with all of its copies.
    """
    is_skewed = index.sizes > max(
        block_rows, _PARTITION_SKEW_FACTOR * index.sizes.mean()
    )
    if not is_skewed.any():
        return index
    in_skewed_partition = col("partition").isin(np.flatnonzero(is_skewed).tolist())
    pruned_df = materialize_to_parquet(
        top_per_group(
            index.rows.where(in_skewed_partition), ["embedding"], ["vec_id"], k + 1
        ).drop("rank")
    )
    sizes = np.where(
        is_skewed,
        _count_rows_per_class(pruned_df, "partition", len(index.sizes)),
        index.sizes,
    )
    return VectorIndex(
        index.rows.where(~in_skewed_partition).unionByName(pruned_df),
        index.router,
        sizes,
    )


def _probes_for_recall(
    index: VectorIndex, queries: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the smallest number of probes that reaches the target `recall`, and the recall it achieves."""
    broadcast_queries = index.rows.sparkSession.sparkContext.broadcast(queries)
    candidates = index.rows.mapInArrow(
        lambda batches: (
            top_k_by_cosine(broadcast_queries.value, batch, k) for batch in batches
        ),
        _NEIGHBOURS_SPARK_SCHEMA,
    )
    ground_truth = (
        broadcast(_top_k_per_query(candidates, k))
        .join(index.rows, "vec_id")
        .select("query_id", "partition")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    probe_ranks = np.vstack(
        [
            index.router.turns(unit_vectors(block))
            for block in queries.to_batches(_ROUTING_BATCH_SIZE)
        ]
    )
    required_probes = (
        probe_ranks[
            pc.index_in(ground_truth["query_id"], queries["vec_id"]),
            ground_truth["partition"],
        ]
        + 1
    )
    n_probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    return n_probes, float(np.mean(required_probes <= n_probes))


def _group_partitions(sizes: np.ndarray, bundle_rows: float) -> np.ndarray:
    """Return each partition's bundle id, by bucketing its starting row offset into ranges of `bundle_rows`."""
    return np.unique((np.cumsum(sizes) - sizes) // bundle_rows, return_inverse=True)[
        1
    ].astype(np.int32)


def _route_queries(
    index: VectorIndex,
    partition_to_bundle: np.ndarray,
    queries: DataFrame,
    n_probes: int,
    min_rows: int,
) -> DataFrame:
    """List the `partitions` to probe per query and `bundle`: the query's top `n_probes`, or more to cover `min_rows`."""
    router, sizes = index.router, index.sizes

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in pa.table(batch).to_batches(_ROUTING_BATCH_SIZE)
        ):
            probe_ranks = router.turns(unit_vectors(block))
            n_below_min = (
                sizes[probe_ranks.argsort(axis=1)].cumsum(axis=1) < min_rows
            ).sum(axis=1, keepdims=True)
            query_indices, partitions = np.nonzero(
                probe_ranks < np.maximum(n_probes, n_below_min + 1)
            )
            bundles = partition_to_bundle[partitions]
            group_starts = np.flatnonzero(
                np.diff(query_indices, prepend=-1) | np.diff(bundles, prepend=-1)
            )
            partition_lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(query_indices)),
                pa.array(partitions, pa.int32()),
            )
            routed_batch = block.take(query_indices[group_starts]).append_column(
                "bundle", pa.array(bundles[group_starts])
            )
            yield routed_batch.append_column("partitions", partition_lists)

    routing_schema = StructType.fromDDL("bundle int, partitions array<int>")
    return queries.mapInArrow(
        route_batches, StructType([*queries.schema, *routing_schema])
    )


def _rerank(
    index: VectorIndex,
    partition_to_bundle: np.ndarray,
    routed_queries: DataFrame,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each routed query's k nearest neighbours within every shard of its bundle."""
    sizes = np.bincount(partition_to_bundle, index.sizes).astype(np.int64)
    row_counts = {
        "shards": sizes,
        "groups": _count_rows_per_class(routed_queries, "bundle", len(sizes)),
    }
    block_counts = {
        name: np.maximum(1, -(-n_rows // block_rows))
        for name, n_rows in row_counts.items()
    }
    block_keys = ["bundle", "shard", "group"]
    n_tasks = get_shuffle_partitions(routed_queries.sparkSession)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = pmod(xxhash64("vec_id", "bundle"), col(f"{salt_col}s")).alias(salt_col)
        replica_id = explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
            replica_col
        )
        salted_df = _with_lookup_columns(df, "bundle", **block_counts).select(
            *df.columns, salt, replica_id
        )
        return salted_df.repartition(n_tasks, *block_keys)

    def rank_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return pa.table(
            top_k_by_cosine(
                queries, vectors, k, _iter_candidate_blocks(queries, vectors)
            )
        )

    salted_queries = salt_and_replicate(routed_queries, "group", "shard")
    salted_vectors = salt_and_replicate(
        _with_lookup_columns(index.rows, "partition", bundle=partition_to_bundle),
        "shard",
        "group",
    )
    return (
        salted_queries.groupBy(*block_keys)
        .cogroup(salted_vectors.groupBy(*block_keys))
        .applyInArrow(rank_block, _NEIGHBOURS_SPARK_SCHEMA)
    )


def _iter_candidate_blocks(
    queries: pa.Table, vectors: pa.Table
) -> Iterator[CandidateBlock]:
    """Yield the query indices and vector indices of each partition that appears in both tables."""
    query_indices = pc.list_parent_indices(
        queries["partitions"].combine_chunks()
    ).to_numpy()
    probe_indices = _indices_by_value(pc.list_flatten(queries["partitions"]))
    vector_indices = _indices_by_value(vectors["partition"])
    for partition in probe_indices.keys() & vector_indices.keys():
        yield query_indices[probe_indices[partition]], vector_indices[partition]


def _indices_by_value(column: pa.ChunkedArray) -> dict[int, np.ndarray]:
    values = column.to_numpy()
    distinct, counts = np.unique(values, return_counts=True)
    return dict(zip(distinct.tolist(), np.split(np.argsort(values), np.cumsum(counts))))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
