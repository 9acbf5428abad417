"""Money arithmetic that is deterministic regardless of partitioning.

Floating-point sums depend on the order of addition, so amounts are summed as whole cents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, rint

from orderflow.functions import ColumnOrName, as_column

_CENTS_SPLIT_BASE = 2.0**13


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, as a double."""
    return rint(as_column(amount) * 100)


def decimal_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a decimal, null beyond 28 digits; sums have 38 digits."""
    # Casting via bigint avoids an intermediate string conversion.
    return coalesce(
        cents(amount).try_cast("bigint"), cents(amount).try_cast("decimal(28, 0)")
    )


def from_cents(whole_cents: Column) -> Column:
    """Convert cents back to an amount, as a double."""
    return whole_cents.cast("double") / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts to the cent, ignoring nulls. Return null if there are no non-null values.

    Cents are split into a quotient and a remainder, summed separately. Both sums are exact up to
    two trillion rows and a total of 7e17, using fast primitive arithmetic, and only the result is
    rounded. An extreme price beyond that range loses precision instead of failing the job.
    """
    quotient = rint(cents(amount) / _CENTS_SPLIT_BASE)
    return from_cents(
        F.sum(quotient) * _CENTS_SPLIT_BASE
        + F.sum(cents(amount) - quotient * _CENTS_SPLIT_BASE)
    )
