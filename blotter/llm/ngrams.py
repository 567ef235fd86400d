"""Byte n-grams of UTF-8 texts, each packed into a long in big-endian order.

Byte n-grams need no tokenizer, work for languages without spaces, and give collision-free keys. Each text is padded
with start markers and one end marker, two byte values that never occur in UTF-8, so n bytes yield n + 1 n-grams.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = 0xFE, 0xFF
MAX_ORDER = 7

_NGRAMS_PER_BATCH = 2**21
_MAX_BUFFERED_NGRAMS = 2**20


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the `count` of each distinct `gram` in the `utf8` column, pre-aggregating before the shuffle."""
    partial_counts = texts.select("utf8").mapInArrow(
        partial(_count_partition_ngrams, order=order), "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def iter_ngram_batches(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of a few million n-grams as (n-grams, start offset of each span, text index of each span)."""
    spans, text_indices, buffered_bytes = [], [], 0
    for text_index, text in enumerate(texts):
        padded = b"".join([bytes([START]) * (order - 1), text, bytes([END])])
        for start in range(0, len(text) + 1, _NGRAMS_PER_BATCH):
            spans.append(padded[start : start + _NGRAMS_PER_BATCH + order - 1])
            text_indices.append(text_index)
            buffered_bytes += len(spans[-1])
            if buffered_bytes >= _NGRAMS_PER_BATCH:
                yield *_extract_ngrams(spans, order), np.array(text_indices)
                spans, text_indices, buffered_bytes = [], [], 0
    if spans:
        yield *_extract_ngrams(spans, order), np.array(text_indices)


def _extract_ngrams(spans: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract n-grams by reading eight bytes at each offset and right-shifting to keep the first `order` bytes."""
    sizes = np.array([len(span) - order + 1 for span in spans])
    starts = np.cumsum(sizes) - sizes
    grams = np.empty(sizes.sum(), np.uint64)
    for span, start, size in zip(spans, starts.tolist(), sizes.tolist()):
        grams[start : start + size] = np.ndarray(
            size, ">u8", span + bytes(8 - order), strides=1
        )
    grams >>= 8 * (8 - order)
    return grams.view(np.int64), starts


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    empty = np.empty(0, np.int64)
    grams, counts = empty, empty
    for batch_grams, _, _ in iter_ngram_batches(
        (text.as_py() for batch in batches for text in batch["utf8"]), order
    ):
        new_grams, new_counts = np.unique(batch_grams, return_counts=True)
        grams = np.concatenate([grams, new_grams])
        counts = np.concatenate([counts, new_counts])
        sort_indices = np.argsort(grams, kind="stable")
        group_starts = np.flatnonzero(np.diff(grams[sort_indices], prepend=-1))
        grams = grams[sort_indices[group_starts]]
        counts = np.add.reduceat(counts[sort_indices], group_starts)
        if len(grams) >= _MAX_BUFFERED_NGRAMS:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams, counts = empty, empty
    yield pa.record_batch({"gram": grams, "count": counts})
