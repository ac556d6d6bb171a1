"""Strict RFC 4180 parsing of individual CSV records.

Spark's CSV reader repairs malformed quoting and accepts numbers and dates in many formats.
These expressions detect such records instead. All quantifiers are possessive, so matching takes
linear time and constant stack space on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"-?[0-9]++"

# Accepted text format for each data type, keyed by Spark type name.
_TYPE_PATTERNS = {
    "integer": _INTEGER_PATTERN,
    "long": _INTEGER_PATTERN,
    "double": r"[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_record(line: Column) -> Column:
    """Split a CSV line into raw fields, keeping quotes. Return null if quoting is malformed."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    terminated_line = F.concat(line, F.lit(","))
    return F.when(is_plain, F.split(line, ",")).when(
        matches(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)++"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field from :func:`split_record`. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if invalid. Whitespace is not trimmed."""
    if data_type.typeName() == "string":
        return text
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        pattern = _INTEGER_PATTERN + fraction_pattern
    else:
        pattern = _TYPE_PATTERNS[data_type.typeName()]
    return F.when(matches(text, pattern), text.try_cast(data_type.simpleString()))
