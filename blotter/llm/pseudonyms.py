"""Keyed, format-preserving pseudonymisation of personal identifiers and dates, using only Spark SQL functions.

A value that passes its format's validation is parsed into a vector of symbols. A Feistel network permutes that vector,
and the result is formatted with the original punctuation and recomputed check digits. Pseudonyms therefore pass the
same validation, equal values get equal pseudonyms regardless of formatting, and distinct values of a format never
collide. No lookup table or shuffle is needed.
"""

import hashlib
import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.documents import read_corpus_table
from blotter.llm.value_formats import FORMATS, Format, let, replace_matches

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.blotter.pseudonym.secret"
DEMONSTRATION_SECRET = "for demonstration only"

_FEISTEL_ROUNDS = 10


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in every document, using the secret configured in `spark.blotter.pseudonym.secret`."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY
        )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, secret or DEMONSTRATION_SECRET).select(
        "doc_id",
        "text",
        size("replacements").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("replacements.kind")), ",").alias("kinds"),
    )


def pseudonymise(
    docs: DataFrame,
    secret: str,
    formats: Sequence[Format] = FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Pseudonymise matching values in `text`, listing each `kind` and `pseudonym` in order in `replacements`.

    With `undo`, the same secret restores the originals, although the zero padding of dates may differ. Values that
    fail validation are left unchanged. Null or empty text is unchanged and has no replacements. All rows and other
    columns are preserved; an existing `replacements` column is overwritten. The key derived from the secret appears
    in the query plan, so event logs are as sensitive as the secret itself.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = _build_combined_pattern(formats)
    text = col("text").cast("string")
    candidates = regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
    with_replacements_df = docs.withColumn(
        "replacements",
        transform(
            candidates,
            lambda candidate: _pseudonymise_value(candidate, formats, key, undo),
        ),
    )
    replaced_text = replace_matches(text, pattern, col("replacements.pseudonym"))
    return with_replacements_df.withColumns(
        {
            "text": when(size("replacements") > 0, replaced_text).otherwise(text),
            "replacements": F.filter(
                "replacements", lambda replacement: isnotnull(replacement["kind"])
            ),
        }
    )


def permute(symbols: Column, key: str, undo: bool = False) -> Column:
    """Apply a keyed permutation over mixed-radix symbol vectors, or its inverse if `undo` is set.

    The halves of the Feistel network are the symbols at even and odd positions. Each round hashes the key and one
    half with SHA-256, then shifts each symbol of the other half by an amount derived from the digest, modulo its radix.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_symbol(digest: Column, symbol: Column, position: Column) -> Column:
            shift = pmod(xxhash64(digest, position), symbol["radix"]).cast("int") * (
                -1 if undo else 1
            )
            shifted = symbol.withField(
                "value", pmod(symbol["value"] + shift, symbol["radix"])
            )
            return when(position % 2 == round_index % 2, shifted).otherwise(symbol)

        fixed_half = F.filter(
            state, lambda _, position: position % 2 != round_index % 2
        )["value"].cast("array<string>")
        digest = sha2(
            concat_ws(" ", lit(key), round_index, size(state), fixed_half), 256
        )
        return let(
            digest,
            lambda bound_digest: transform(
                state,
                lambda symbol, position: shift_symbol(bound_digest, symbol, position),
            ),
        )

    return aggregate(
        lit(sorted(range(_FEISTEL_ROUNDS), reverse=undo)), symbols, apply_round
    )


def _build_combined_pattern(formats: Sequence[Format]) -> str:
    """Build one regex that tries the formats in order. Adjacent formats with the same prefix share a lookahead."""
    by_prefix = groupby(formats, lambda fmt: fmt.opening)
    branches = (
        f"(?={prefix})(?:{'|'.join(fmt.pattern for fmt in group)})"
        for prefix, group in by_prefix
    )
    return f"(?<![0-9A-Za-z])(?:{'|'.join(branches)})"


def _pseudonymise_value(
    value: Column, formats: Sequence[Format], key: str, undo: bool
) -> Column:
    """Return `kind` and `pseudonym` for the first format that accepts the value, else a null kind and the original."""

    def build_replacement(fmt: Format) -> Column:
        pseudonym = let(
            permute(fmt.symbols(value), f"{key} {fmt.kind}", undo),
            lambda permuted: fmt.written(value, permuted),
        )
        replacement = struct(lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym"))
        return when(
            when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value)), replacement
        )

    unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("pseudonym"))
    return coalesce(*map(build_replacement, formats), unchanged)
