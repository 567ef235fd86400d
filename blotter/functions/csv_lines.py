"""CSV parsing expressions, both strict (RFC 4180) and lenient (tolerating stray and unclosed quotes).

`from_csv` needs a fixed field count and silently repairs bad quoting, but files must be validated as delivered. All
regex quantifiers are possessive, so lines of any length match in linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from blotter.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED}"|{_UNQUOTED})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f',"?+((?<="){_QUOTED}|{_UNQUOTED})"?+'

# In lenient parsing, a quote is special only at the start of a field.
_LENIENT_FIELD = rf'(?:"{_QUOTED}"|(?!")[^,\r\n]*+)'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_QUOTED}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED}\z'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_CONTENT))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), fields
    )


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field from `split_fields`, without trimming. Return null if it is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def split_fields_lenient(record: ColumnOrName) -> Column:
    """Split a record into raw fields. Mid-field quotes are literal; an unclosed quote extends to the record's end."""
    record = as_column(record)
    fields = regexp_extract_all(
        concat(lit(","), record), lit(f',((?:"{_QUOTED})?+[^,]*+)')
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def parse_field_lenient(field: Column) -> Column:
    """Unquote a field from `split_fields_lenient`, without trimming. Return null if it is empty."""
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED})"?', "$1"), lit('""'), lit('"')
    )
    return when(
        ~field.isin("", '"', '""'),
        when(field.startswith('"'), unquoted).otherwise(field),
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def closes_quotes(line: Column) -> Column:
    """Check whether a quote opened on an earlier line is closed at a field boundary on this line."""
    return line.rlike(rf'\A{_QUOTED}"(?![^,\r])')


def split_records(text: Column, num_fields: Column) -> Column:
    """Split text into non-empty records. A multiline record must have valid quoting and `num_fields` fields."""
    record_pattern = format_string(
        rf"{_LENIENT_FIELD}(?:,{_LENIENT_FIELD}){{%d}}+(?![^\r\n])", num_fields - 1
    )
    return regexp_extract_all(
        text, concat(lit(r"(?=[^\r\n])(?:"), record_pattern, lit(r"|[^\r\n]++)")), 0
    )


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line contains only spaces and control characters."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def parse_header(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return transform(
        split_fields_lenient(strip_byte_order_mark(header)),
        lambda f: lower(trim(parse_field_lenient(f))),
    )


def find_column_index(column_names: ColumnOrName, *aliases: str) -> Column:
    """Return the zero-based index of the first alias found in `parse_header` output (first occurrence), or null."""
    positions = [
        nullifzero(array_position(column_names, alias.lower())) for alias in aliases
    ]
    return (coalesce(*positions) - 1).cast("int")
