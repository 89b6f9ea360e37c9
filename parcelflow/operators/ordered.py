"""Running aggregates over a global order, without a global sort.

A running total "per record, in arrival order" is naturally written as
``sum(x) OVER (PARTITION BY key ORDER BY position)``.  At scale that plan fails
twice: a few hot keys (one product type holds a fifth of all rows) put most of
the data into a handful of tasks, and a keyless running value (an ordinal, an
ascending watermark) puts *all* of it into one.

This module splits the order into **chunks** -- contiguous runs of the order
such as one archive file or one time bucket -- and computes every running value
in two parts:

1. inside its chunk, with a window partitioned by ``(chunk, key)``; the input is
   shuffled once, by chunk, and every window reuses that layout;
2. the *carry* from all earlier chunks of the same key, from a small table with
   one row per ``(key, chunk)``: the chunk's aggregate (combined map-side), then
   an exclusive prefix over chunks.  With ``coarse`` columns (a prefix of the
   chunk columns, such as day and hour) the prefix is taken in two levels -- the
   carry of each coarse unit enters its unit as a leading row, the same way as
   below -- so no task ever sees more than the chunks of one coarse unit or the
   coarse units of one key.

Each carry enters the data as one marker row placed before its chunk's rows, so
the windows add it like any earlier row: there is no join back and no per-row
lookup, however many keys a chunk holds.

Chunks must be ordered by their columns, and every row of a chunk must come
after every row of each earlier chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM = "sum"
COUNT = "count"
MAX_BEFORE = "max_before"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``how`` is ``sum`` (inclusive sum of ``value``, nulls skipped, null while all
    are null), ``count`` (inclusive count of rows) or ``max_before`` (largest
    ``value`` among strictly earlier rows, null when there is none).
    ``key`` names the grouping columns; a null key is one group.  Rows where
    ``where`` is false take part in nothing (their own result is meaningless).
    ``start`` goes on from earlier data: a row per key, with its aggregate so far
    in the column ``total``.
    """

    name: str
    how: str
    value: str | None = None
    key: tuple[str, ...] = field(default_factory=tuple)
    where: Column | None = None
    start: DataFrame | None = None


def _agg(how: str, c: Column) -> Column:
    if how == MAX_BEFORE:
        return F.max(c)
    if how == COUNT:
        return F.count(c)
    return F.sum(c)


def _merge(how: str, c: Column) -> Column:
    """Aggregate of partial aggregates: counts and sums add up, maxima take the max."""
    return F.max(c) if how == MAX_BEFORE else F.sum(c)


def _measure(spec: Running) -> Column:
    if spec.how == COUNT:
        base = F.lit(1)
    else:
        base = F.col(spec.value)
    if spec.where is not None:
        base = F.when(spec.where, base)
    return base


def exclusive_prefix(
    stats: DataFrame, how: str, key: Sequence[str], chunk: Sequence[str], coarse: Sequence[str], out: str
) -> DataFrame:
    """Add ``out``: the aggregate of ``__tot`` over earlier chunks of the same key."""
    before = Window.unboundedPreceding, -1
    fine = [c for c in chunk if c not in coarse]
    if not coarse or not fine:
        w = Window.partitionBy(*key).orderBy(*chunk).rowsBetween(*before)
        return stats.withColumn(out, _merge(how, F.col("__tot")).over(w))
    # Level 2: the carry of each coarse unit from the earlier units of its key.
    w2 = Window.partitionBy(*key).orderBy(*coarse).rowsBetween(*before)
    units = stats.groupBy(*key, *coarse).agg(_merge(how, F.col("__tot")).alias("__ctot"))
    markers = units.select(
        *key, *coarse, F.lit(0).alias("__unit"), _merge(how, F.col("__ctot")).over(w2).alias("__tot")
    )
    # Level 1: inside a coarse unit, that carry enters as a row ahead of its chunks.
    w1 = Window.partitionBy(*key, *coarse).orderBy("__unit", *fine).rowsBetween(*before)
    both = stats.withColumn("__unit", F.lit(1)).unionByName(markers, allowMissingColumns=True)
    out_df = both.withColumn(out, _merge(how, F.col("__tot")).over(w1))
    return out_df.where(F.col("__unit") == 1).drop("__unit")


def running_aggregates(
    df: DataFrame,
    chunk: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    coarse: Sequence[str] = (),
    peers: bool = False,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add one column per ``Running`` spec, evaluated in the global order
    ``(chunk..., order...)``.

    ``peers=True`` treats rows with equal ``order`` values as peers: inclusive
    aggregates cover them and ``max_before`` excludes them (``order`` must then be
    one integer column).  Otherwise ``order`` must be unique inside a chunk.
    Chunk columns must not be null.

    ``spread`` names columns that are in every spec's ``key``: a chunk's rows are dealt to tasks by
    them too.  With many keys, chunks can then be long, which leaves few carries to shuffle.

    The carry of each ``(chunk, key)`` enters the data as one *marker row* placed
    before the chunk's rows; the windows then add it like any earlier row, so no
    join is needed and the rows are shuffled exactly once.
    """
    chunk = list(chunk)
    order = list(order)
    if peers and len(order) != 1:
        raise ValueError("peer ordering needs exactly one integer order column")
    if any(c not in spec.key for spec in specs for c in spread):
        raise ValueError("rows can only be spread by columns that are in every key")
    measured = df.withColumn("__mark", F.lit(1))
    for i, spec in enumerate(specs):
        measured = measured.withColumn(f"__m{i}", _measure(spec))

    combined = measured
    for i, spec in enumerate(specs):
        key = list(spec.key)
        # Per (chunk, key) aggregate, combined map-side before its shuffle.
        aggs = [_agg(spec.how, F.col(f"__m{i}")).alias("__tot")]
        if peers:
            aggs.append(F.min(order[0]).alias("__first"))
        stats = measured.groupBy(*chunk, *key).agg(*aggs)
        if spec.start is not None:  # without a chunk, and so before all others
            start = spec.start.select(*key, F.col("total").alias("__tot"))
            stats = stats.unionByName(start, allowMissingColumns=True)
        carry = exclusive_prefix(stats, spec.how, key, chunk, list(coarse), "__carry")
        marker_cols = [*chunk, *key, F.lit(0).alias("__mark"), F.col("__carry").alias(f"__m{i}")]
        if peers:
            marker_cols.append((F.col("__first") - 1).cast(df.schema[order[0]].dataType).alias(order[0]))
        markers = carry.where(F.col("__carry").isNotNull()).select(*marker_cols)
        combined = combined.unionByName(markers, allowMissingColumns=True)

    rows = combined.repartition(*chunk, *spread)
    for i, spec in enumerate(specs):
        w = Window.partitionBy(*chunk, *spec.key)
        w = w.orderBy(*order) if peers else w.orderBy("__mark", *order)
        upper = -1 if spec.how == MAX_BEFORE else Window.currentRow
        w = w.rangeBetween(Window.unboundedPreceding, upper) if peers else w.rowsBetween(
            Window.unboundedPreceding, upper
        )
        agg = F.max if spec.how == MAX_BEFORE else F.sum
        value = agg(F.col(f"__m{i}")).over(w)
        if spec.how == SUM:
            value = value.cast(_sum_type(df, spec.value))
        elif spec.how == COUNT:
            value = F.coalesce(value, F.lit(0)).cast("long")
        rows = rows.withColumn(spec.name, value)

    drop = ["__mark", *[f"__m{i}" for i in range(len(specs))]]
    return rows.where(F.col("__mark") == 1).drop(*drop)


def _sum_type(df: DataFrame, column: str) -> T.DataType:
    """Type of an exact running sum: decimals widen to 38 digits, same scale."""
    dt = df.schema[column].dataType
    if isinstance(dt, T.DecimalType):
        return T.DecimalType(38, dt.scale)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return T.LongType()


TIME_CHUNK = "__tchunk"
TIME_COARSE = "__tcoarse"


ARRIVAL_CHUNK_SECONDS = 10


def with_time_chunks(
    df: DataFrame, ts: str, width_seconds: int = ARRIVAL_CHUNK_SECONDS, per_coarse: int | None = None
) -> DataFrame:
    """Add time-bucket chunk columns for an order that starts with instant ``ts``:
    ``__tchunk`` (buckets of ``width_seconds``) and ``__tcoarse`` (runs of
    ``per_coarse`` buckets, an hour by default).  Use them as
    ``chunk=[__tcoarse, __tchunk]`` and ``coarse=[__tcoarse]``; drop them afterwards.

    A bucket is the unit of work of the ordered windows: pick the width so that
    a bucket's rows fit a task comfortably (10 s holds 10 million rows at a
    million messages a second)."""
    if per_coarse is None:
        per_coarse = max(1, 3600 // int(width_seconds))
    width_us = int(width_seconds) * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("long")
    return df.withColumn(TIME_CHUNK, bucket).withColumn(
        TIME_COARSE, F.floor(F.col(TIME_CHUNK) / F.lit(int(per_coarse))).cast("long")
    )


def with_integer_chunks(df: DataFrame, position: str, width: int = 1 << 16, per_coarse: int = 256) -> DataFrame:
    """Chunk columns for an order by one integer column (runs of ``width`` values)."""
    return df.withColumn(TIME_CHUNK, F.floor(F.col(position) / F.lit(int(width))).cast("long")).withColumn(
        TIME_COARSE, F.floor(F.col(TIME_CHUNK) / F.lit(int(per_coarse))).cast("long")
    )


CHUNKS = [TIME_COARSE, TIME_CHUNK]
COARSE = [TIME_COARSE]
