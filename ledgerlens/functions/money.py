"""Exact money sums.

Line values are doubles, and a double sum depends on the order in which
rows meet, which differs between runs and partitionings. Summing in a wide
decimal makes every total exact and repeatable, so rankings and class
boundaries do not flip on rounding noise; the result is emitted as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten decimal places keep the doubles' significant digits for money values.
MONEY = "decimal(38,10)"


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as double; 0.0 when there are no values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c.cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")
