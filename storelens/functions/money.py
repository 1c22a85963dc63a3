"""Money columns.

Amounts are read as exact two-place decimals before they are summed, so totals do not pick up
binary floating-point error and rounding is half-up. ``DECIMAL(18,2)`` holds sums of up to
10^16, which is far beyond any shop's revenue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column | str) -> Column:
    """Read a numeric or text amount as ``DECIMAL(18,2)``, rounding half-up."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def half_up_mean(c: Column | str) -> Column:
    """Aggregate: the mean of an exact decimal column rounded half-up to two places.

    ``sum / count`` keeps 12 decimal places before the final rounding (``avg`` keeps only 6,
    which could round a mean just below a half-cent up).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(c) / F.count(c).cast("decimal(20,0)"), 2)
