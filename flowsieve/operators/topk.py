"""Top-k operators: the newest rows of a table by an ordering key.

``latest`` is a plain ``orderBy(...).limit(n)``, which Spark plans as a per-task top-k
followed by one small merge (``TakeOrderedAndProject``), with no full shuffle.

``newest_since`` bounds the question in time when rows are costly to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, order_by: list[str], n: int = 100) -> DataFrame:
    """The ``n`` rows with the largest ``order_by`` values, newest first."""
    return df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)


def with_position(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Number the rows of a small, already limited result 1, 2, ... by ``order_by`` descending."""
    w = Window.orderBy(*[F.col(c).desc() for c in order_by])
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def newest_since(df: DataFrame, time: str, n: int) -> list:
    """Hours to start from, newest first, so that at least ``n`` rows, then ``4 n``, ``16 n``
    and so on lie at or after them; the last is the first hour of all.

    Only ``time`` is read, and one count an hour comes to the driver.
    """
    hours = df.where(F.col(time).isNotNull()).groupBy(F.date_trunc("hour", time).alias("hour")).count().orderBy(F.desc("hour")).collect()
    starts, rows = [], 0
    for i, h in enumerate(hours):
        rows += h["count"]
        if rows >= n or i == len(hours) - 1:
            starts.append(h["hour"])
            n = 4 * max(n, rows)
    return starts
