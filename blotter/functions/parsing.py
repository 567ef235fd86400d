"""Strict parsers for raw string columns.

Spark's casts are too permissive for these sources (they accept `1d` and `NaN` as numbers, for instance), so values are
validated with a regex first. This also avoids the cost of the exception that each failed cast throws internally.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    try_to_timestamp,
    unix_micros,
    when,
)

from blotter.functions import ColumnOrName, as_column
from blotter.functions.clock import from_seconds

# Timestamp format of the records system, as a Spark datetime pattern.
STANDARD_TIME_FORMAT = "M/d/yyyy h:m:s a"
TIME_FORMATS = (STANDARD_TIME_FORMAT,)

_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_TIME = (
    r"\A\d\d?+/\d\d?+/(?!0000)\d{4} (?:1[0-2]|0?+[1-9]):[0-5]?\d:[0-5]?\d [AaPp][Mm]\z"
)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace. Values such as `34.0` become null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing surrounding whitespace. `NaN`, `1e999` and `2,5` become null."""
    text = as_column(text)
    value = text.try_cast("double")
    cannot_overflow = (
        (octet_length(text) < 309) & ~text.contains("e") & ~text.contains("E")
    )
    return when(
        text.rlike(_DECIMAL) & (cannot_overflow | (F.abs(value) < float("inf"))), value
    )


def parse_currency(text: ColumnOrName) -> Column:
    """Parse an amount such as `$52,310.50` as a double."""
    return parse_number(regexp_replace(text, "[$,]", ""))


def parse_date(text: ColumnOrName, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse the date from a string that `parse_time` accepts. Cheaper when the time of day is not needed."""
    text = as_column(text)
    if tuple(formats) != TIME_FORMATS:
        return parse_time(text, formats).cast("date")
    return when(text.rlike(_TIME), _to_year_month_day(text).try_cast("date"))


def parse_time(text: ColumnOrName, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse a TIMESTAMP_NTZ with the first Spark datetime pattern that fully matches. Invalid values become null.

    The default format is `month/day/year hour:minute:second AM` or `PM`, with optional zero padding. The session time
    zone is never used, so timestamps in a daylight saving gap are preserved as written.
    """
    text = as_column(text)
    return coalesce(
        *[
            (
                _parse_standard_time(text)
                if f == STANDARD_TIME_FORMAT
                else _parse_time_with_format(text, f)
            )
            for f in formats
        ]
    )


def _parse_time_with_format(text: Column, pattern: str) -> Column:
    def token_to_regex(token: re.Match) -> str:
        if token["literal"] is not None or not token["letter"]:
            return re.escape(token["literal"] or token[0][0])
        if token["letter"] in "aE" or token[0].startswith("MMM"):
            return "[A-Za-z]+"
        return (
            r"\d\d?"
            if len(token[0]) == 1
            else "(?!0000)" * (token[0] == "yyyy") + rf"\d{{{len(token[0])}}}"
        )

    regex = re.sub(
        r"'(?P<literal>[^']*)'|(?P<letter>[A-Za-z])(?P=letter)*|.",
        token_to_regex,
        pattern,
    )
    utc_time = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return when(
        text.rlike(rf"\A{regex}\z"),
        from_seconds(unix_micros(utc_time).cast("decimal(18)") / 10**6),
    )


def _parse_standard_time(text: Column) -> Column:
    time_of_day = substring_index(substring_index(text, " ", 2), " ", -1)
    unadjusted_time = concat_ws(" ", _to_year_month_day(text), time_of_day).try_cast(
        "timestamp_ntz"
    )
    am_pm_offset = (text.contains("P") | text.contains("p")).cast(
        "int"
    ) - text.contains(" 12:").cast("int")
    return when(
        text.rlike(_TIME), unadjusted_time + am_pm_offset * expr("INTERVAL 12 HOURS")
    )


def _to_year_month_day(text: Column) -> Column:
    month_and_day = substring_index(text, "/", 2)
    year = substring(substring_index(text, "/", -1), 1, 4)
    return concat_ws(
        "-",
        year,
        substring_index(month_and_day, "/", 1),
        substring_index(month_and_day, "/", -1),
    )
