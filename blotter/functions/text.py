"""String matching, tokenisation and normalisation."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    upper,
    when,
)

from blotter.functions import ColumnOrName, as_column


def contains_any_keyword(text: ColumnOrName, keywords: str | Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive literal substring. Return false for null."""
    lowered = lower(text)
    keywords = [keywords] if isinstance(keywords, str) else keywords
    has_match = reduce(
        or_, (lowered.contains(lower(lit(keyword))) for keyword in keywords), lit(False)
    )
    return as_column(text).isNotNull() & has_match


def tokens(text: ColumnOrName) -> Column:
    """Split on spaces into non-empty tokens, preserving order and duplicates. Return an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), " "), "")


def canonical(text: ColumnOrName) -> Column:
    """Normalise text by uppercasing, trimming and collapsing repeated spaces."""
    text = as_column(text)
    collapsed = when(text.contains("  "), regexp_replace(text, " {2,}", " ")).otherwise(
        text
    )
    return upper(trim(collapsed))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def python_literal(text: ColumnOrName) -> Column:
    """Format text as a single-line Python string literal, quoted like `repr`. Null is rendered as `None`."""
    text = escaped = as_column(text)
    for character, escape in {
        "\\": r"\\",
        "\n": r"\n",
        "\r": r"\r",
        "\t": r"\t",
    }.items():
        escaped = replace(escaped, lit(character), lit(escape))
    return (
        when(text.isNull(), "None")
        .when(text.contains("'") & ~text.contains('"'), format_string('"%s"', escaped))
        .otherwise(format_string("'%s'", replace(escaped, lit("'"), lit(r"\'"))))
    )
