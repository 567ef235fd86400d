"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from blotter.llm.documents import text_or_empty
from blotter.llm.words import batch_by_size, iter_text_chunks

# Token ids are stored as packed unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)
_PORTION_BYTES, _PORTION_WORDS = 4 * 2**20, 250


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary, located via the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append `end_id`, and split the ids into pieces of at most `max_length` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and binary `ids`. Only a row's last piece can be shorter than
    `max_length`. A null or empty text yields just `end_id`, and duplicate rows yield duplicate pieces. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    tokenise = partial(
        _tokenise_batches, shared=tokenizer_bc, max_length=max_length, end_id=end_id
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).cast("binary").alias("utf8"),
    )
    return texts.mapInArrow(tokenise, from_arrow_schema(_PIECES_SCHEMA))


class Encoder:
    """Encodes UTF-8 texts, caching token ids per word if the tokenizer is insensitive to whitespace."""

    def __init__(self, definition: str, memory_bytes: int = 20 * 2**20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._memory_bytes = memory_bytes
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = b" One  two,\tthree\r\n\x0b4\x0c's. two One"
        self._by_word = (
            self._encode_whole(probe) == self._encode_by_word([probe])[0].tolist()
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Return the token ids of each text, without truncating or adding special tokens."""
        if not self._by_word:
            return (np.array(self._encode_whole(text), ID_TYPE) for text in texts)
        chunked_texts = [list(iter_text_chunks(text)) or [b""] for text in texts]
        encoded = chain.from_iterable(
            map(
                self._encode_by_word,
                batch_by_size(chain(*chunked_texts), _PORTION_BYTES),
            )
        )
        return (
            np.concatenate(list(islice(encoded, len(chunks))))
            for chunks in chunked_texts
        )

    def _encode_whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        pa.default_memory_pool().release_unused()
        # Evict the newest cache entries first, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > self._memory_bytes and len(
            self._words
        ):
            num_retained = len(self._words) * 9 // 10
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        # Split off a trailing comma or full stop so a word needs one cache entry instead of three. This is safe after
        # these letters; others, such as U+0130, normalise to end in a combining mark that shares a token with the
        # punctuation.
        spaced = pc.replace_substring_regex(
            pa.array(texts, pa.string()), r"([a-zß-öø-ÿ])([.,]\s)", r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        new_ids = [
            self._ids_of_each(new_words.slice(start, _PORTION_WORDS))
            for start in range(0, len(new_words), _PORTION_WORDS)
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return np.split(
            ids.values.to_numpy(), ids.offsets.take(words.offsets).to_numpy()[1:-1]
        )

    def _ids_of_each(self, words: pa.StringArray) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            " ".join(words.to_numpy(zero_copy_only=False)), add_special_tokens=False
        )
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        list_offsets = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64
        ).searchsorted(word_starts)
        return pa.ListArray.from_arrays(
            list_offsets, pa.array(encoding.ids, pa.uint32())
        )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    encoder = shared.value["encoder"] = shared.value.get("encoder") or Encoder(
        shared.value["definition"]
    )

    def iter_pieces(doc_ids: Sequence[int], texts: Sequence[bytes]) -> Iterator[tuple]:
        for doc_id, text_ids in zip(doc_ids, encoder.encode(texts)):
            ids = np.append(text_ids, np.uint32(end_id)).astype(ID_TYPE, copy=False)
            for piece_index, start in enumerate(range(0, len(ids), max_length)):
                piece = ids[start : start + max_length]
                yield doc_id, piece_index, start, len(piece), piece.tobytes()

    rows = (
        (doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(*batch.columns)
    )
    for row_batch in batch_by_size(rows, _PORTION_BYTES, lambda row: len(row[1]) + 100):
        yield pa.record_batch(list(zip(*iter_pieces(*zip(*row_batch)))), _PIECES_SCHEMA)
    pa.default_memory_pool().release_unused()
