"""Places of regular-expression matches in text columns, with SQL functions only.

A match's place is worked out from the texts between the matches: all of them are found in
one pass, and running sums of their lengths give starts and ends in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _end(text: Column) -> Column:
    return F.right(text, F.lit(60))


def matches(text: Column | str, kind: str, rank: int, pattern: str, end: Callable[[Column], Column] = _end,
            values: Column | None = None) -> Column:
    """Every match of a Java pattern, leftmost first, as an array.

    Each has its kind, the kind's rank (which orders spans of equal start), its number,
    its value, the length of the text since the match before it, and the ``end`` of that text,
    by default its last 60 characters. ``values`` are the matched texts, null or empty if there
    are none, where an earlier step has them; otherwise the pattern is searched for here.
    """
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) if values is None else values
    between = F.transform(F.split(text, pattern, -1), lambda x: F.struct(F.length(x).alias("skipped"), end(x).alias("before")))
    both = F.transform(F.arrays_zip(found.alias("value"), between.alias("between")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), i.alias("number"), x["value"].alias("value"),
        x["between"]["skipped"].alias("skipped"), x["between"]["before"].alias("before")))
    return F.when(F.size(found) > 0, F.slice(both, 1, F.size(found)))


def last_words(text: Column) -> Column:
    """The end of a text from the space before its last two words on; all of it if it has fewer."""
    # The first part runs to the end and goes back from there, so that only the last words are tried.
    end = F.regexp_extract(text, r"(?s)\A.*(\s\S++\s++\S++\s*+)\z", 1)
    return F.when(end != "", end).otherwise(text)


def words_before(row: str = "row") -> tuple[Column, Column]:
    """The two words before each exploded match, as the text has them; empty if there are fewer.

    Needs matches with :func:`last_words`. Words may themselves hold matches, so the texts
    around the two matches before are put together again.
    """
    earlier = Window.partitionBy(row, "kind").orderBy("number")
    text = F.concat_ws("", *(F.lag(c, n).over(earlier) for n in (2, 1) for c in ("before", "value")), "before")
    words = lambda i: F.regexp_extract(text, r"(\S+)\s+(\S+)\s*\z", i)
    return words(1), words(2)


def places(found: DataFrame, row: str = "row") -> DataFrame:
    """Add ``start`` and ``end`` (exclusive) to exploded matches; ``row`` names their text."""
    so_far = Window.partitionBy(row, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("skipped") + F.length("value")).over(so_far)
    return found.repartition(F.col(row)).withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def outside_base() -> Column:
    """Whether a span shares no character with one whose ``base`` is true; for rows of one text each."""
    ordered = Window.partitionBy("row").orderBy("start", "rank")
    reached = F.max(F.when(F.col("base"), F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("base"), F.col("start"))).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))


def in_words(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, by start and then rank, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.rank, s.end, s.kind)))
    return F.concat_ws(",", F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def spans_per_row(spans: DataFrame, kinds: list[str], row: str = "row") -> DataFrame:
    """One row per text that has spans: ``n_<kind>`` of each, ``base`` and ``all`` spans in words.

    Spans with ``base`` false count only in ``all``.
    """
    span = F.struct("start", "rank", "end", "kind")
    counts = [F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds]
    return spans.groupBy(row).agg(
        *counts,
        in_words(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        in_words(F.collect_list(span)).alias("all"),
    )
