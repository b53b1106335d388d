"""Trip revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.settings import MONEY_COLUMNS


def revenue(columns: Sequence[str] = MONEY_COLUMNS) -> Column:
    """Row-wise sum of the money parts, a missing part counting as 0.

    Negative amounts (refunds) count; NaN is not replaced. The sum is built
    left to right in the order given.
    """
    total: Column | None = None
    for name in columns:
        part = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        total = part if total is None else total + part
    if total is None:
        raise ValueError("revenue needs at least one money column")
    return total
