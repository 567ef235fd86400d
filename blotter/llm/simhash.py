"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), joined on their segment popcounts.

Each fingerprint is split into segments and mapped to the grid point whose coordinates are the segment popcounts.
Flipping a bit moves that point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance. A range join on the grid therefore finds every matching pair, and an exact Hamming distance check
removes the false positives.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    sequence,
    shiftleft,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from blotter.llm.documents import map_texts, apply_keep_decisions, read_corpus_table
from blotter.llm.words import iter_word_chunks
from blotter.operators.components import connected_components
from blotter.operators.joins import broadcast_if_small
from blotter.operators.skew import join_in_blocks
from blotter.sources.workspace import materialize_to_parquet

BITS = 64
SHINGLE_SEED = 42


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    clusters = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), BITS // 4, "0")
    return clusters.select(
        "doc.doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` from each near-duplicate cluster, unchanged."""
    return apply_keep_decisions(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Return one row per `doc` with its `fingerprint`, `repeats` count, `component_id` and `kept` flag.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Each connected component is
    identified by its smallest id (nulls last), and that document is kept. Null, empty and blank texts have fingerprint
    zero and are matched like any other. Duplicate rows are listed once, and empty input returns no rows. Only distinct
    fingerprints are joined, so a group of exact duplicates costs the same as one document.
    """
    hashed_docs = map_texts(
        docs, lambda text: (simhash(text, shingle_words),), "fingerprint long"
    )
    fingerprints = materialize_to_parquet(
        hashed_docs.groupBy("doc", "fingerprint").agg(F.count("*").alias("repeats"))
    )
    min_doc = min_by("doc", struct(isnull("doc.doc_id"), "doc"))
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(min_doc.alias("doc"))
    )

    edges = find_hamming_pairs(distinct.select("fingerprint"), max_distance, segments)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize_to_parquet(distinct.join(components, "fingerprint"))
    canonical = broadcast_if_small(
        materialize_to_parquet(
            members.groupBy("component").agg(min_doc.alias("leader"))
        )
    )
    joined = distinct.join(
        members.join(canonical, "component").select("fingerprint", "leader"),
        "fingerprint",
        "left",
    )
    canonical_lookup = materialize_to_parquet(
        joined.select("fingerprint", coalesce("leader", "doc").alias("leader"))
    )
    return fingerprints.join(canonical_lookup, "fingerprint").select(
        "doc",
        "fingerprint",
        "repeats",
        col("leader.doc_id").alias("component_id"),
        (col("doc") == col("leader")).alias("kept"),
    )


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lower-cased. A text with fewer than `shingle_words` words is treated as a single shingle,
    and a text with no words has no shingles.
    """
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return simhash(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_hamming_pairs(
    df: DataFrame, max_distance: int = 2, segments: int = 32, block_rows: int = 500
) -> DataFrame:
    """Find pairs `a` < `b` of distinct `fingerprint`s within Hamming distance `max_distance`. Pairs may be repeated.

    Two grid points are within that Manhattan distance if and only if their neighbourhoods of half that radius share a
    cell, so the range join becomes an equi-join on nearby cells. More `segments` produce more cells but fewer false
    positives: two random fingerprints collide with a probability of about 4e-7 at 16 segments, and 2e-11 at 32. Skewed
    cells are split into blocks and spread across tasks.
    """
    if segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "Fingerprints have 2, 4, 8, 16 or 32 segments, and no distance is negative"
        )
    points = df.select(
        "fingerprint", grid_point(col("fingerprint"), segments).alias("home")
    )
    explode_cells = partial(_explode_nearby_cells, segments=segments)
    left_radius = max_distance // 2
    right_radius = max_distance - max_distance // 2
    left = explode_cells(points, left_radius).withColumnsRenamed(
        {"fingerprint": "a", "home": "home_a"}
    )
    right = explode_cells(points, right_radius).withColumnsRenamed(
        {"fingerprint": "b", "home": "home_b"}
    )

    shared_points = points.groupBy("home").count().filter(col("count") > 1)
    count_exprs = [F.sum("count").alias(side) for side in ("left_rows", "right_rows")]
    cell_counts = (
        explode_cells(shared_points, right_radius).groupBy("cell").agg(*count_exprs)
    )
    candidates = join_in_blocks(left, right, ["cell"], block_rows, cell_counts)
    # Fingerprints with the same grid point share all their cells, so only match them at that point.
    dedup_filter = (col("a") < col("b")) & (
        (col("home_a") != col("home_b")) | (col("cell") == col("home_a"))
    )
    return candidates.filter(
        dedup_filter & (bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)
    ).select("a", "b")


def grid_point(fingerprint: Column, segments: int) -> Column:
    """Replace each segment of the fingerprint with its popcount, packing all coordinates into one long."""
    width = BITS // segments
    counts = [
        shiftleft(
            bit_count(_extract_segment(fingerprint, lit(shift), width)).cast("long"),
            shift,
        )
        for shift in range(0, BITS, width)
    ]
    return reduce(lambda point, count: point.bitwiseOR(count), counts)


def _explode_nearby_cells(rows: DataFrame, steps: int, segments: int) -> DataFrame:
    """Explode each row into one row per `cell` within Manhattan distance `steps` of its `home` grid point."""
    cells = array("home")
    for _ in range(steps):
        cells = array_distinct(
            flatten(
                transform(cells, lambda cell: _adjacent_cells(cell, BITS // segments))
            )
        )
    return rows.withColumn("cell", explode(cells))


def _adjacent_cells(cell: Column, width: int) -> Column:
    """Return the cell and its neighbours along every axis, clamped to the grid bounds."""

    def step_along_axis(shift: Column, step: int) -> Column:
        count = _extract_segment(cell, shift, width)
        new_count = greatest(lit(0), least(count + step, lit(width)))
        return cell.bitwiseXOR(
            call_function("shiftleft", count.bitwiseXOR(new_count), shift)
        )

    shifts = sequence(lit(0), lit(BITS - 1), lit(width))
    lower_cells = transform(shifts, lambda shift: step_along_axis(shift, -1))
    upper_cells = transform(shifts, lambda shift: step_along_axis(shift, 1))
    return concat(array(cell), lower_cells, upper_cells)


def _extract_segment(bits: Column, shift: Column, width: int) -> Column:
    return call_function("shiftrightunsigned", bits, shift).bitwiseAND(2**width - 1)
