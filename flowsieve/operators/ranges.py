"""Range assignment: match offsets to the ``[start, end)`` ranges that hold them.

Spark has no range join. Ranges are cut into fixed-width offset buckets and joined on
``(topic, partition, bucket)``, then filtered by the exact bounds. The bucket width is
the mean range length, so each range spans about two buckets and each bucket holds about
two ranges: candidate pairs stay linear in the input, and a hot partition's offsets are
spread over many join keys instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def bucket_width(ranges: DataFrame, start: str = "start_offset", end: str = "end_offset") -> int:
    row = ranges.where(F.col(end) > F.col(start)).agg(
        F.avg(F.col(end) - F.col(start)).alias("w")
    ).first()
    return max(1, int(row["w"])) if row and row["w"] is not None else 1


def assign_ranges(offsets: DataFrame, ranges: DataFrame, keys: list[str] | None = None,
                  start: str = "start_offset", end: str = "end_offset") -> DataFrame:
    """Pair each offset row with every range holding it (``start <= offset < end``).

    ``offsets`` needs ``keys`` and ``offset``; ``ranges`` needs ``keys``, ``start`` and
    ``end`` plus any payload columns, which are carried into the result.
    """
    key_cols = keys or ["topic", "partition"]
    width = bucket_width(ranges, start, end)
    spans = ranges.where(F.col(end) > F.col(start)).withColumn(
        "_bucket",
        F.explode(F.sequence(
            F.floor(F.col(start) / width).cast("long"),
            F.floor((F.col(end) - 1) / width).cast("long"),
        )),
    )
    tagged = offsets.withColumn("_bucket", F.floor(F.col("offset") / width).cast("long"))
    pairs = tagged.join(spans, key_cols + ["_bucket"])
    return pairs.where((F.col("offset") >= F.col(start)) & (F.col("offset") < F.col(end))).drop("_bucket")
