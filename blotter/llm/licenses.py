"""License notice detection using a positional inverted index, queried by the rarest words.

The index maps each template word to its offsets in the templates. A first pass over the corpus computes each word's
inverse document frequency (IDF). A second pass looks up each document's highest-IDF template words, and every posting
gives a candidate start position for its template. Where the postings align, the template's key phrases are verified
and all its words are scored. No text is shuffled, and the index is no larger than the templates.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    explode,
    lit,
    size,
)

from blotter.llm.documents import map_texts, read_corpus_table
from blotter.llm.license_templates import BASE_PHRASES, NOTICES, Template
from blotter.llm.words import iter_word_chunks

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

BASE_LICENSE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
ahead AS (
    SELECT doc_id, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS four
    FROM numbered),
phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')),
places AS (SELECT doc_id, start, label FROM ahead JOIN phrases ON starts_with(four || ' ', phrase || ' '))
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

WordPositions = Mapping[bytes, list[int]]


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license family mentions with their positions, matched notices and best match score."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), (*BASE_PHRASES, *NOTICES)
    )
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    )
    return scanned.select(
        "doc.doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _concat_distinct_labels(col("base.label")).alias("base_labels"),
        _concat_distinct_labels(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    rare_words: int = 6,
    slack: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Return each row's `doc`, `n_words` and license `matches`: `template` (its index), `label`, `start` and `score`.

    Candidates are selected using the `rare_words` rarest words a text shares with a template. A match requires all key
    phrases and an IDF-weighted fraction of at least `min_score` of the template's words, each within `slack` words of
    its expected position. `start` is the zero-based word position of the first key phrase. Null or empty text has no
    words and no matches, duplicate rows are preserved, and empty input returns no rows.
    """
    vocabulary = {word for template in templates for word in _tokenise(template.text)}
    index = RareWordIndex(
        templates,
        inverse_document_frequencies(docs, vocabulary),
        rare_words,
        slack,
        min_score,
    )
    schema_ddl = "n_words long, matches array<struct<template: int, label: string, start: long, score: double>>"
    return map_texts(docs, index.scan, schema_ddl)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows. Values are always positive."""

    def extract_known_words(text: bytes) -> tuple[list[bytes]]:
        # Emit an empty sentinel word for every row, so its frequency is the total row count.
        return (
            list(
                {b""}.union(
                    *map(
                        vocabulary.intersection,
                        iter_word_chunks(text.translate(_NORMALISATION_TABLE)),
                    )
                )
            ),
        )

    doc_words = map_texts(docs, extract_known_words, "words array<binary>").select(
        explode("words").alias("word")
    )
    doc_freqs = {
        bytes(word): count
        for word, count in doc_words.groupBy("word").count().collect()
    }
    return {
        word: math.log((doc_freqs.get(b"", 0) + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


class RareWordIndex:
    """Inverted index from each word to its (template index, offset) postings, queried rarest word first."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        rare_words: int,
        slack: int,
        min_score: float,
    ):
        self._templates, self._idf = templates, idf
        self._rare_words = rare_words
        self._slack = slack
        self._min_score = min_score
        self._words = [
            list(enumerate(_tokenise(template.text))) for template in templates
        ]
        self._key_phrases = [_locate_key_phrases(template) for template in templates]
        self._least_weights = [min_score * self._weight(words) for words in self._words]
        self._postings = defaultdict(list)
        for template_idx, words in enumerate(self._words):
            for offset, word in words:
                self._postings[word].append((template_idx, offset))

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, int, float]]]:
        """Return the text's word count and its matches, sorted by position."""
        positions = defaultdict(list)
        n_words = 0
        vocabulary = self._idf
        for chunk in iter_word_chunks(text.translate(_NORMALISATION_TABLE)):
            for position, word in enumerate(chunk, n_words):
                if word in vocabulary:
                    positions[word].append(position)
            n_words += len(chunk)

        scores = {}
        for template_idx, origin in self._agreed_origins(positions):
            starts = [
                self._find_phrase(positions, words, origin + offset)
                for offset, words in self._key_phrases[template_idx]
            ]
            score = self._share_in_place(positions, self._words[template_idx], origin)
            if None not in starts and score >= self._min_score:
                scores[starts[0], template_idx] = max(
                    score, scores.get((starts[0], template_idx), 0)
                )
        return n_words, [
            (i, self._templates[i].label, start, score)
            for (start, i), score in sorted(scores.items())
        ]

    def _agreed_origins(self, positions: WordPositions) -> Iterator[tuple[int, int]]:
        """Yield (template index, start) pairs where at least half of the rarest shared words, by IDF weight, align."""
        hits = defaultdict(list)
        for word in sorted(positions, key=self._idf.get, reverse=True):
            for template_idx, offset in self._postings[word]:
                hits[template_idx].append((offset, word))
        for template_idx, matched in hits.items():
            if self._weight(matched) >= self._least_weights[template_idx]:
                rarest = matched[: self._rare_words]
                origins = {
                    position - offset
                    for offset, word in matched
                    for position in positions[word]
                }
                yield from (
                    (template_idx, origin)
                    for origin in origins
                    if 2 * self._share_in_place(positions, rarest, origin) >= 1
                )

    def _share_in_place(
        self, positions: WordPositions, words: list[tuple[int, bytes]], origin: int
    ) -> float:
        aligned = [
            (offset, word)
            for offset, word in words
            if _occurs_near(positions, word, origin + offset, self._slack)
        ]
        return self._weight(aligned) / self._weight(words)

    def _weight(self, words: list[tuple[int, bytes]]) -> float:
        return math.fsum(self._idf[word] for _, word in words)

    def _find_phrase(
        self, positions: WordPositions, phrase: list[bytes], expected: int
    ) -> int | None:
        """Return the start of the exact phrase match nearest to `expected`, or None if none is within the slack."""
        starts = (
            expected + shift
            for shift in sorted(range(-self._slack, self._slack + 1), key=abs)
        )
        matches = (
            start
            for start in starts
            if all(
                _occurs_near(positions, word, p, 0)
                for p, word in enumerate(phrase, start)
            )
        )
        return next(matches, None)


def _occurs_near(
    positions: WordPositions, word: bytes, position: int, slack: int
) -> bool:
    word_positions = positions.get(word, ())
    idx = bisect_left(word_positions, position - slack)
    return idx < len(word_positions) and word_positions[idx] <= position + slack


def _tokenise(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


def _locate_key_phrases(template: Template) -> list[tuple[int, list[bytes]]]:
    words, located = _tokenise(template.text), []
    for phrase in map(_tokenise, template.key_phrases or [template.text]):
        offsets = [
            offset
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        ]
        if not phrase or not offsets:
            raise ValueError(
                f"A key phrase of {template.label!r} has no words, or is not part of its text"
            )
        located.append((offsets[0], phrase))
    return located


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
