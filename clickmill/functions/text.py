"""Text normalisation and parsing. Malformed input returns null instead of raising, even in ANSI mode."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat_ws,
    date_format,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    to_json,
    translate,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"
NULL_TEXT = "null"

# A decimal number with optional sign and exponent. Possessive quantifiers keep matching linear.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def lookup_key(text: Column) -> Column:
    """Normalise an id to match cleaned clicks: lowercase A-Z and replace null or 'null' with an empty string."""
    return regexp_replace(lower_ascii(coalesce(text, lit(""))), rf"\A{NULL_TEXT}\z", "")


def split_line(line: Column, separator: str) -> Column:
    """Trim, lowercase and split a line into fields. Quoting is not supported, and empty fields are kept."""
    return split(strip(lower_ascii(line)), re.escape(separator))


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal. It is wrapped in an array because ``to_json`` rejects plain strings."""
    return btrim(to_json(array(text)), lit("[]"))


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the result of ``expr`` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse a
    line once per reference. Filters on the output of a generator are not pushed down.
    """
    return explode(array(expr))


def to_integer(text: Column) -> Column:
    """Parse an optional minus sign and one to nine digits as an int. Return null for anything else."""
    return when(text.rlike(r"\A-?[0-9]{1,9}\z"), text.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else, including 'nan' and '1e999'."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def to_day(text: Column) -> Column:
    """Parse a yyyyMMdd date. Return null if it is invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_day(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return date_format(day, "yyyyMMdd")


def day_in_name(file_name: Column) -> Column:
    """Parse the first eight consecutive digits of a path as a date. Return null if they are missing or invalid."""
    return to_day(regexp_extract(file_name, "[0-9]{8}", 0))
