"""Columns of the caller that an operator passes on."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes an ``operator`` on documents that returns their columns indifferent to the names of these columns.

    All but doc_id and text travel in a single column, so none can clash with those that the operator adds."""

    @wraps(operator)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        others = [c for c in docs.columns if c not in ("doc_id", "text")]
        if not others:
            return operator(docs, *args, **options)
        packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"))
        done = operator(packed, *args, **options)
        return done.select(*[F.col(f"others.`{c}`" if c in others else c).alias(c) for c in docs.columns])

    return run
