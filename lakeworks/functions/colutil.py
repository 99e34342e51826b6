"""Small helpers for accepting column names or columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """A ``Column`` from a column name or a column."""
    return F.col(c) if isinstance(c, str) else c
