"""Every-Nth progress reports over an ordered stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_every(n: int) -> int:
    """Validate the reporting interval: a positive integer."""
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"the reporting interval must be a positive integer, got {n!r}")
    return n


def every_nth(df: DataFrame, n: int, ordinal: str = "ordinal") -> DataFrame:
    """Rows whose 1-based ``ordinal`` is a multiple of ``n``."""
    check_every(n)
    return df.where(F.col(ordinal) % F.lit(n) == 0)
