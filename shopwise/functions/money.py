"""Money as exact decimal cents.

Raw files carry money as floating point (``50.989999999999995``).  Every job
rounds each value half-up to cents first and then sums exactly as decimals, so
results do not depend on row order the way float sums do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def cents(c: Column | str) -> Column:
    """Round a float amount half-up to cents as DECIMAL(18,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts already in cents, kept as DECIMAL(18,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY)


def mean_half_up(total: Column, n: Column) -> Column:
    """``total / n`` rounded half-up to cents, computed in whole cents so no
    intermediate rounding can create a false tie."""
    c = (total * 100).cast("long")
    doubled = F.abs(c) * 2 + n
    q = ((doubled - doubled % (n * 2)) / (n * 2)).cast("long")  # a whole number, so the division is exact
    return (F.signum(c) * q).cast("decimal(20,0)").__truediv__(F.lit(100)).cast(MONEY)


def exact_mean_double(total: Column, n: Column) -> Column:
    """Unrounded mean of exact cents as a double: the exact sum divided by n."""
    return total.cast("double") / n
