"""Exact deduplication using composable polynomial fingerprints with chunk-level verification.

A text's fingerprint is the polynomial with its UTF-8 bytes as coefficients, evaluated at 256 modulo a prime (Karp and
Rabin, 1987). Since F(a + b) = F(a) * 256^|b| + F(b), the chunks of a large document can be hashed by different tasks,
shifted by the number of trailing bytes, and summed in any order. Equal fingerprints only identify candidates: a join
then compares their chunks byte for byte, so a hash collision can't merge different texts.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    xxhash64,
)

from blotter.llm.documents import (
    with_text_join_hint,
    to_keyed_utf8,
    apply_keep_decisions,
    read_corpus_table,
)
from blotter.operators.joins import broadcast_if_small
from blotter.sources.workspace import materialize_to_parquet

# A 62-bit safe prime, so the powers of 256 don't repeat within any text.
HASH_MODULUS = 3_962_088_142_011_216_263

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group, the id kept for that group, and the SHA-256 of its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = (
        to_keyed_utf8(docs)
        .select("doc", sha2("utf8", 256).alias("text_sha256"))
        .distinct()
    )
    return (
        find_exact_duplicates(docs)
        .join(digests, "doc")
        .select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the original row with the largest `doc_id`."""
    return apply_keep_decisions(docs, find_exact_duplicates(docs))


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 2**16,
    modulus: int = HASH_MODULUS,
    lane_size: int = 64,
) -> DataFrame:
    """Return one row per `doc` with its `repeats`, its group's `keep_id` and `group_size`, and a `kept` flag.

    Among documents with identical text, the one with the largest id is kept. Null text is treated as empty. Duplicate
    rows are listed once, but each counts towards `group_size`. Empty input returns no rows. The other arguments only
    affect performance; large groups are salted into buckets (lanes) of about `lane_size` documents to avoid skew.
    """
    unresolved = materialize_to_parquet(
        compute_fingerprints(docs, chunk_bytes, modulus)
    )
    resolved = []
    while True:
        candidates = materialize_to_parquet(
            _select_canonical_candidates(unresolved, lane_size)
        )
        collisions = materialize_to_parquet(
            _find_hash_collisions(docs, candidates, chunk_bytes)
        )
        if collisions.isEmpty():
            break
        resolved.append(candidates.join(collisions, "doc", "left_anti"))
        unresolved = materialize_to_parquet(
            unresolved.join(collisions, "doc", "left_semi")
        )

    members = reduce(DataFrame.unionByName, resolved, candidates)
    group_sizes = (
        members.groupBy("keeper")
        .agg(F.sum("repeats").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return members.join(
        broadcast_if_small(materialize_to_parquet(group_sizes)), "keeper", "left"
    ).select(
        "doc",
        "repeats",
        col("keeper.doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc") == col("keeper")).alias("kept"),
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = 2**16, modulus: int = HASH_MODULUS
) -> DataFrame:
    """Return one row per `doc` with its `n_bytes`, `repeats` and a `fingerprint` independent of `chunk_bytes`.

    Single-chunk texts are hashed during the scan. Only the chunks of longer texts are repartitioned across tasks.
    """

    def compute_terms(chunks: DataFrame, up_to_bytes: float) -> DataFrame:
        return chunks.mapInArrow(
            partial(_hash_chunks, modulus=modulus, up_to_bytes=up_to_bytes),
            chunks.schema,
        )

    unhashed = _split_into_chunks(to_keyed_utf8(docs), chunk_bytes).withColumn(
        "term", lit(None).cast("long")
    )
    first_pass = materialize_to_parquet(compute_terms(unhashed, chunk_bytes))
    repartitioned = first_pass.filter(isnull("term")).repartition("doc", "start")
    terms = first_pass.filter(isnotnull("term")).union(
        compute_terms(repartitioned, math.inf)
    )
    # Each duplicate row contributes every term again, so divide the sum by the row count.
    sums = terms.groupBy("doc", "n_bytes").agg(
        F.sum(col("term").cast("decimal(20)")).alias("total"),
        count_if(col("start") == 0).alias("repeats"),
    )
    fingerprint = (col("total") / col("repeats") % modulus).cast("long")
    return sums.select("doc", "n_bytes", "repeats", fingerprint.alias("fingerprint"))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode `utf8` into `chunk` rows with a `start` offset and the text's `n_bytes`. Empty text yields one chunk."""
    starts = sequence(lit(0), greatest(length("utf8") - 1, lit(0)), lit(chunk_bytes))
    chunks = transform(
        starts,
        lambda start: struct(
            start.alias("start"),
            substring("utf8", start + 1, chunk_bytes).alias("chunk"),
        ),
    )
    chunked = texts.withColumns({"n_bytes": length("utf8"), "chunks": chunks}).drop(
        "utf8"
    )
    return chunked.select("*", inline_outer("chunks")).drop("chunks")


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], modulus: int, up_to_bytes: float
) -> Iterator[pa.RecordBatch]:
    """For texts within `up_to_bytes`, replace each `chunk` with a `term`: its hash shifted by the trailing length."""

    def compute_term(chunk: bytes, bytes_to_end: int) -> int:
        return (
            int.from_bytes(chunk)
            % modulus
            * pow(256, bytes_to_end - len(chunk), modulus)
            % modulus
        )

    for batch in batches:
        rows = zip(
            batch["chunk"], batch["n_bytes"].to_pylist(), batch["start"].to_pylist()
        )
        terms = [
            compute_term(chunk.as_py(), size - start) if size <= up_to_bytes else None
            for chunk, size, start in rows
        ]
        term_array = pa.array(terms, pa.int64())
        unhashed = pc.if_else(term_array.is_null(), batch["chunk"], None)
        yield batch.drop_columns(["chunk", "term"]).append_column(
            "chunk", unhashed
        ).append_column("term", term_array)


def _select_canonical_candidates(fingerprints: DataFrame, lane_size: int) -> DataFrame:
    """Assign each document a `keeper`: the largest `doc` with the same length and fingerprint.

    `lanes` is the group's number of salt buckets, or null for a single-document group.
    """
    groups = fingerprints.groupBy("n_bytes", "fingerprint").agg(
        F.max("doc").alias("keeper"), count("*").alias("size")
    )
    candidate_groups = (
        groups.filter(col("size") > 1)
        .withColumn("lanes", ceil(col("size") / lane_size))
        .drop("size")
    )
    candidates = fingerprints.join(
        broadcast_if_small(materialize_to_parquet(candidate_groups)),
        ["n_bytes", "fingerprint"],
        "left",
    )
    return candidates.select(
        "doc", "repeats", coalesce("keeper", "doc").alias("keeper"), "lanes"
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return each `doc` with a chunk that differs from the canonical (`keeper`) chunk at the same offset."""
    to_verify = with_text_join_hint(
        candidates.filter(isnotnull("lanes")).drop("repeats")
    )
    # Drop duplicate rows so each candidate is compared with its canonical document only once.
    chunks = materialize_to_parquet(
        _split_into_chunks(
            to_keyed_utf8(docs).join(to_verify, "doc"), chunk_bytes
        ).distinct()
    )
    is_canonical = col("doc") == col("keeper")
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    doc_salt = pmod(xxhash64("doc"), "lanes")
    canonical_chunks = chunks.filter(is_canonical).select(
        "keeper", "start", all_salts.alias("lane"), col("chunk").alias("original")
    )
    candidate_chunks = chunks.filter(~is_canonical).select(
        "keeper", "start", doc_salt.alias("lane"), "doc", "chunk"
    )
    chunk_pairs = candidate_chunks.join(
        canonical_chunks.hint("merge"), ["keeper", "start", "lane"]
    )
    return chunk_pairs.filter(col("chunk") != col("original")).select("doc").distinct()
