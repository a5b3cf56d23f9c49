"""Numeric parsing and helpers. Malformed or overflowing values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, shiftrightunsigned, xxhash64

_LEADING_WHITESPACE_PATTERN = r"^\p{IsWhite_Space}*+"
_INTEGER_PATTERN = r"([+-]?[0-9]++)"
_DECIMAL_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"


def leading_integer(text: Column | str) -> Column:
    """Parse a string's leading 64-bit integer: ' 12', '12.9' and '12abc' all parse as 12."""
    return regexp_extract(
        text, _LEADING_WHITESPACE_PATTERN + _INTEGER_PATTERN, 1
    ).try_cast("bigint")


def leading_decimal(text: Column | str) -> Column:
    """Parse the leading decimal number of a string such as '.5', '35e-1' or '4 stars'."""
    return regexp_extract(
        text, _LEADING_WHITESPACE_PATTERN + _DECIMAL_PATTERN, 1
    ).try_cast("double")


def whole_integer(text: Column | str) -> Column:
    """Parse an entire string as a 64-bit integer, ignoring surrounding ASCII whitespace."""
    return regexp_extract(text, rf"^\s*+{_INTEGER_PATTERN}\s*+\z", 1).try_cast("bigint")


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")


def random_fraction(seed: int, salt: str, *id_cols: str) -> Column:
    """Hash the seed, salt and id columns to a deterministic, uniform value in [0, 1).

    Unlike `rand`, the result is stable across partitioning, row order and task retries. Different
    salts give independent values.
    """
    digest = xxhash64(
        lit(f"{salt}:{seed}"), *(col(name).cast("bigint") for name in id_cols)
    )
    return shiftrightunsigned(digest, 11) / float(2**53)
