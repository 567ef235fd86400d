"""Helpers for processing UTF-8 texts of any length in bounded-size chunks and batches."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

T = TypeVar("T")

# Words are delimited by ASCII whitespace (space, and tab through carriage return), matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")


def iter_text_chunks(text: bytes, chunk_bytes: int = 2**20) -> Iterator[bytes]:
    """Yield chunks of about `chunk_bytes` bytes, splitting only at word boundaries."""
    start = 0
    while start < len(text):
        separator = _SEPARATOR.search(text, start + chunk_bytes)
        end = separator.end() if separator else len(text)
        yield text[start:end]
        start = end


def iter_word_chunks(text: bytes, chunk_bytes: int = 2**20) -> Iterator[list[bytes]]:
    """Iterate over the words of the text in order, as one list per chunk."""
    return map(bytes.split, iter_text_chunks(text, chunk_bytes))


def batch_by_size(
    items: Iterable[T], target_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch items in order, flushing once a batch reaches or exceeds `target_size`. The last batch may be smaller."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
