"""Split CSV text into lines and fields, and parse the fields into typed values.

Every parser validates its input format strictly and returns null instead of raising an error, so a malformed
field never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def to_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is malformed."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_timestamp(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is invalid."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def data_lines(file_text: Column) -> Column:
    """Return the non-empty lines, always skipping the first line as a header. Null input gives an empty array."""
    lines = split(coalesce(file_text, lit("")), r"\r?\n")
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def has_data_lines(file_text: Column) -> Column:
    """Check whether :func:`data_lines` would return any lines, without splitting the text."""
    return coalesce(file_text.rlike(r"\n(?!\r?\n|\z)"), lit(False))


def split_fields(line: Column, quoted: bool = True) -> Column:
    """Split a CSV line into untrimmed fields. If ``quoted`` is false, quotes are treated as literal characters."""
    simple_split = split(line, ",")
    if not quoted:
        return simple_split
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(simple_split)


def quote_field(text: Column) -> Column:
    """Format ``text`` as a CSV field, quoting only when necessary. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
