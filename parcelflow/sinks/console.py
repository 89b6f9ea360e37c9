"""Result lines as the jobs print them: ``(key,value)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_line(key: Column, value: Column) -> Column:
    """``(key,value)`` text; a null shows as ``null``."""
    return F.format_string("(%s,%s)", key, value)


def console_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """One ``line`` per result row."""
    return df.select(pair_line(F.col(key), F.col(value)).alias("line"))


def print_stream(df: DataFrame, key: str, value: str, checkpoint: str, **trigger):
    """Print each result of a streaming DataFrame to standard output."""
    lines = console_lines(df, key, value)
    w = lines.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.outputMode("append").start()
