"""Arithmetic on vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the double-precision dot product of the first `rank` components of two columns.

    The sum is unrolled because `zip_with` and `aggregate` do not support code generation.
    """
    terms = [f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(rank)]
    return expr(" + ".join(["0D", *terms]))


def divide_vector(vector_col: str, divisor_col: str, rank: int) -> Column:
    """Divide each of a vector's `rank` components by another column."""
    return array(
        [expr(f"double(`{vector_col}`[{i}]) / `{divisor_col}`") for i in range(rank)]
    )
