"""PII value formats, with column expressions that encode each value as a vector of symbols and decode it again.

A *symbol* is a struct of a `value` and its `radix` (exclusive upper bound). Decoding is format-preserving and
injective: every vector decodes to a valid value of the same format, and distinct vectors decode to distinct values.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    forall,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

# The years 1900 to 2099 span exactly 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_ERAS = 17
_DAYS_PER_ERA = 4297

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_EMAIL_ADDRESS = (
    r"[\w.%+-]{1,64}+@[0-9A-Za-z-]{1,63}+(?:\.[A-Za-z][0-9A-Za-z-]{0,62}+){1,8}"
)
# No card number starts with 20xx. Excluding it stops a preceding year from matching as the card's first group.
_CARD = r"(?!20\d\d\D)[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_NANP_PHONE_WITH_PLUS_ONE = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
_NANP_PHONE_NATIONAL = r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
# International numbers vary in length, so the match must not consume the start of a following date.
_INTERNATIONAL_PHONE = (
    rf"\+[2-9](?:[ -]?\d){{7,14}}(?![/-]\d|(?<= \d\d?) {_MONTH} \d{{4}})"
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_DIGIT, _LETTER_OR_DIGIT = r"\d", "[0-9A-Za-z]"


@dataclass(frozen=True)
class Format:
    """A PII format: its Java regex (`pattern`), encoder (`symbols`), decoder (`written`) and validator (`is_valid`).

    `opening` is a cheap regex that matches the start of every value of this format. It only speeds up the scan.
    """

    kind: str
    pattern: str
    symbols: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull
    opening: str = ""


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` with the n-th replacement. Expects one replacement per match."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, new: concat_ws("", prefix, new),
    )
    return array_join(parts, "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def date_format(fmt: str, pattern: str) -> Format:
    """Build a format for valid dates from 1900 to 2099 in the Spark datetime format `fmt`.

    A given date encodes to the same symbols regardless of `fmt`.
    """

    def to_days(value: Column) -> Column:
        return datediff(try_to_date(value, fmt), lit(_FIRST_DAY))

    def encode(value: Column) -> Column:
        return array(
            _symbol(to_days(value) / _DAYS_PER_ERA, _ERAS),
            _symbol(to_days(value) % _DAYS_PER_ERA, _DAYS_PER_ERA),
        )

    def decode(_: Column, symbols: Column) -> Column:
        return F.date_format(
            date_add(
                lit(_FIRST_DAY),
                symbols[0]["value"] * _DAYS_PER_ERA + symbols[1]["value"],
            ),
            fmt,
        )

    return Format(
        "date",
        pattern,
        encode,
        decode,
        lambda value: to_days(value).between(0, _ERAS * _DAYS_PER_ERA - 1),
    )


def _standalone_pattern(pattern: str) -> str:
    """Wrap a number pattern so it does not match part of a longer word, decimal or dotted version."""
    return rf"(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


def _symbol(value: Column, radix: Column | int) -> Column:
    return struct(value.cast("int").alias("value"), lit(radix).alias("radix"))


def _extract_characters(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _base_code_point(char: Column) -> Column:
    return when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))


def _character_symbols(text: Column, pattern: str) -> Column:
    """Encode each digit or letter matching `pattern` as one symbol, ignoring letter case."""
    return transform(
        _extract_characters(text, pattern),
        lambda char: _symbol(
            F.ascii(char) - _base_code_point(char), when(char >= "A", 26).otherwise(10)
        ),
    )


def _replace_characters(text: Column, pattern: str, symbols: Column) -> Column:
    new_chars = zip_with(
        _extract_characters(text, pattern),
        symbols,
        lambda old, new: F.char(_base_code_point(old) + new["value"]),
    )
    return replace_matches(text, pattern, new_chars)


def _character_format(
    kind: str, pattern: str, char_pattern: str, fix_checksum=lambda value: value
) -> Format:
    """Build a format with one symbol per `char_pattern` match. Values are valid if unchanged by `fix_checksum`."""
    return Format(
        kind,
        pattern,
        lambda value: _character_symbols(value, char_pattern),
        lambda value, symbols: let(
            _replace_characters(value, char_pattern, symbols), fix_checksum
        ),
        lambda value: fix_checksum(value) == value,
    )


def _with_luhn_digit(card: Column) -> Column:
    body = left(card, length(card) - 1)
    digits = _extract_characters(reverse(body), _DIGIT).cast("array<int>")
    weighted = transform(
        digits,
        lambda digit, i: when((i % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(
            digit
        ),
    )
    return concat(
        body, pmod(-aggregate(weighted, lit(0), lambda acc, digit: acc + digit), 10)
    )


def _with_iban_check_digits(account: Column) -> Column:
    country = left(account, lit(2))
    bban = substr(account, lit(5))
    remainder = aggregate(
        _extract_characters(concat(bban, country, lit("00")), _LETTER_OR_DIGIT),
        lit(0),
        lambda acc, char: concat(acc, conv(char, 36, 10)).cast("int") % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, bban)


def _digit_groups(value: Column, *widths: int) -> list[Column]:
    """Split the trailing digits of `value` into integers of the given widths."""
    digits = regexp_replace(value, r"\D", "")
    return [
        substring(digits, -sum(widths[i:]), width).cast("int")
        for i, width in enumerate(widths)
    ]


def _digit_group_format(
    kind: str, pattern: str, *ranges: tuple[int, int], unused: int | None = None
) -> Format:
    """Build a format ending in digit groups with inclusive (min, max) `ranges`. The first group excludes `unused`."""
    widths = [len(str(high)) for _, high in ranges]
    exclusions = [unused, *[None] * (len(ranges) - 1)]

    def encode(value: Column) -> Column:
        encoded = []
        for number, (low, high), excluded in zip(
            _digit_groups(value, *widths), ranges, exclusions
        ):
            if excluded is not None:
                number = when(number < excluded, number).when(
                    number > excluded, number - 1
                )
                high = high - 1
            encoded.append(_symbol(number - low, high - low + 1))
        return array(encoded)

    def decode(value: Column, symbols: Column) -> Column:
        numbers = [symbols[i]["value"] + low for i, (low, _) in enumerate(ranges)]
        if unused is not None:
            numbers[0] += (numbers[0] >= unused).cast("int")
        digits = format_string("".join(f"%0{width}d" for width in widths), *numbers)
        return replace_matches(
            value,
            rf"\d(?!(?:\D*\d){{{sum(widths)}}})",
            _extract_characters(digits, _DIGIT),
        )

    return Format(kind, pattern, encode, decode, lambda value: _in_range(encode(value)))


def _in_range(symbols: Column) -> Column:
    return forall(
        symbols, lambda symbol: symbol["value"].between(0, symbol["radix"] - 1)
    )


def _min_octet(num_digits: Column) -> Column:
    return element_at(lit([0, 10, 100, 256]), num_digits)


def _octet_symbols(address: Column) -> Column:
    """Encode each octet as its offset within the range of octets with the same number of digits."""

    def encode_octet(octet: Column) -> Column:
        low = _min_octet(length(octet))
        return _symbol(octet.cast("int") - low, _min_octet(length(octet) + 1) - low)

    return transform(split(address, r"\."), encode_octet)


def _replace_octets(address: Column, symbols: Column) -> Column:
    octets = zip_with(
        split(address, r"\."),
        symbols,
        lambda old, new: _min_octet(length(old)) + new["value"],
    )
    return array_join(octets.cast("array<string>"), ".")


_NUMBERS_AND_DATES = (
    _character_format(
        "card", _standalone_pattern(_CARD), r"(?<=..)\d(?!$)", _with_luhn_digit
    ),
    _character_format(
        "iban",
        _standalone_pattern(
            r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){3,7}(?: \d{1,3})?)"
        ),
        "(?<=.{4})[0-9A-Z]",
        _with_iban_check_digits,
    ),
    _digit_group_format(
        "phone",
        _standalone_pattern(f"{_NANP_PHONE_WITH_PLUS_ONE}|{_NANP_PHONE_NATIONAL}"),
        (200, 999),
        (200, 999),
        (0, 9999),
    ),
    # A +1 prefix marks a phone number even if its area or exchange code is unassignable. Such codes stay unassignable.
    _digit_group_format(
        "phone",
        _standalone_pattern(_NANP_PHONE_WITH_PLUS_ONE),
        (0, 199),
        (0, 999),
        (0, 9999),
    ),
    _digit_group_format(
        "phone",
        _standalone_pattern(_NANP_PHONE_WITH_PLUS_ONE),
        (200, 999),
        (0, 199),
        (0, 9999),
    ),
    _character_format(
        "phone",
        _standalone_pattern(_INTERNATIONAL_PHONE),
        r"(?<=\d[ -]?\d[ -]?\d[ -]?)\d",
    ),
    _digit_group_format(
        "ssn",
        _standalone_pattern(r"\d{3}-\d\d-\d{4}"),
        (1, 899),
        (1, 99),
        (1, 9999),
        unused=666,
    ),
    Format(
        "ipv4",
        _standalone_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _octet_symbols,
        _replace_octets,
        lambda address: _in_range(_octet_symbols(address)),
    ),
    date_format("yyyy-MM-dd", r"\d{4}-\d\d-\d\d(?![0-9A-SU-Za-z])"),
    date_format("MM/dd/yyyy", _standalone_pattern(r"\d\d/\d\d/\d{4}")),
    date_format("M/d/yyyy", _standalone_pattern(r"\d\d?/\d\d?/\d{4}")),
    date_format("dd.MM.yyyy", _standalone_pattern(r"\d\d\.\d\d\.\d{4}")),
    date_format("MMMM d, yyyy", _standalone_pattern(rf"{_MONTH} \d\d?, \d{{4}}")),
    date_format("d MMMM yyyy", _standalone_pattern(rf"\d\d? {_MONTH} \d{{4}}")),
)

# Email domains, the first two digits of a card number, and IBAN and phone country codes are preserved.
FORMATS = (
    _character_format("email", _EMAIL_ADDRESS, "[0-9A-Za-z](?=.*@)"),
    *(
        replace(value_format, opening="[0-9A-Z+(]")
        for value_format in _NUMBERS_AND_DATES
    ),
)
