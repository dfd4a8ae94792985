"""Strict parsing of single CSV lines.

Spark's CSV reader tolerates stray quotes, and its casts accept values such as ``5d`` and ``inf``.
These expressions return null in both cases so that malformed lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the shops' exports.
NULL_TOKENS = ("", "NA", "NaN", "null")

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DAY_FIRST_DATE = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed or stray quote."""
    # Lines never contain a newline, so it can safely replace each comma outside quotes.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), f",(?:{_QUOTED})?", "\n$1")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.when(~line.contains('"'), F.split(line, ","))
    return fields.when(is_well_formed, F.split(unquoted, "\n"))


def normalize_field(field: Column) -> Column:
    """Trim surrounding spaces and convert ``NULL_TOKENS`` to null."""
    value = F.trim(field)
    return F.when(~value.isin(*NULL_TOKENS), value)


def parse_integer(value: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null if invalid or out of range."""
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def parse_decimal(value: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent, or return null."""
    number = value.try_cast("double")
    return F.when(value.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_iso_date_string(value: Column) -> Column:
    """Reformat dd.MM.yyyy as yyyy-MM-dd, leaving any other text unchanged."""
    return F.regexp_replace(value, _DAY_FIRST_DATE, "$3-$2-$1")


def parse_date(value: Column) -> Column:
    """Parse a dd.MM.yyyy date, returning null if invalid."""
    return F.when(
        value.rlike(_DAY_FIRST_DATE), to_iso_date_string(value).try_cast("date")
    )


PARSERS = {"bigint": parse_integer, "double": parse_decimal, "date": parse_date}
