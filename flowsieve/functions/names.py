"""Name cleaning: the scorer's rule for turning raw wire names into column names, and one for labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.schema import clean_name


def clean_name_col(raw: Column) -> Column:
    """Trim a name, then turn every ``/``, space and ``.`` into ``_``; case is kept."""
    return F.regexp_replace(F.trim(raw), "[/ .]", "_")


def plain_label(label: Column) -> Column:
    """A label in upper case, without outer white space."""
    return F.upper(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))


def unique_names_col(names: Column) -> Column:
    """Make an array of cleaned names unique, in order.

    A name equal, ignoring case, to one already given gets ``_1``, ``_2``, ... : the
    smallest suffix that leaves it unused. Runs as a JVM higher-order function, so a
    file's header is resolved inside the task that reads it.
    """
    def step(acc, name):
        taken = F.transform(acc, lambda a: F.lower(a))
        candidates = F.transform(
            F.sequence(F.lit(0), F.size(acc) + 1),
            lambda k: F.when(k == 0, name).otherwise(F.concat(name, F.lit("_"), k.cast("string"))),
        )
        free = F.filter(candidates, lambda c: ~F.array_contains(taken, F.lower(c)))
        return F.array_append(acc, F.element_at(free, 1))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def unique_clean_names(raw_names: list[str]) -> list[str]:
    """Driver-side twin of ``unique_names_col(clean_name_col(...))`` for a DataFrame's columns."""
    out: list[str] = []
    taken: set[str] = set()
    for raw in raw_names:
        base = clean_name(raw)
        name, k = base, 0
        while name.lower() in taken:
            k += 1
            name = f"{base}_{k}"
        taken.add(name.lower())
        out.append(name)
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by position to its clean, unique name, in one projection."""
    return df.toDF(*unique_clean_names(df.columns))
