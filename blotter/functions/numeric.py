"""Ratios, rounding and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, rint, signum, try_divide, when

from blotter.functions import ColumnOrName, as_column


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: float = 1
) -> Column:
    """Return `per * numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * float(per), denominator)


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a percentage, or null if the denominator is 0."""
    return safe_ratio(numerator, denominator, per=100)


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Map a number to its bucket label. `edges` are the inclusive lower bounds of all buckets after the first."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("Bands need ascending edges, and one more label than edges")
    bucket_index = sum(
        ((as_column(value) >= edge).cast("int") for edge in edges), lit(0)
    )
    return get(lit(list(labels)), bucket_index)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a double to two decimal places using its exact binary value, with ties to even, like Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat 2.675 (stored as
    2.67499...) as a tie. Multiplying by 100 can create the same false tie. Dekker splitting recovers the exact
    rounding error of that product, and its sign determines the rounding direction.
    """
    amount = as_column(amount)
    cents = amount * 100
    scaled = amount * (2**27 + 1)
    high = scaled - (scaled - amount)
    error = (high * 100 - cents) + (amount - high) * 100
    tie_correction = when(F.abs(cents % 1) == 0.5, signum(error) / 2).otherwise(0)
    # At 2**46 and above, adjacent doubles are more than a cent apart.
    return when(F.abs(amount) < 2**46, rint(cents + tie_correction) / 100).otherwise(
        amount
    )
