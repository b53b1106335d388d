"""Text clean-up of codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalised_code(code: str | Column) -> Column:
    """A code with surrounding blanks removed and letters in upper case."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(c))
