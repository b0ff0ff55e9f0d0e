"""Jobs that watch the scorer in service: how late it stores flows, and whether live traffic
still looks like what its model was trained on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.ml import pipeline as pl
from flowsieve.operators.ranges import assign_ranges
from flowsieve.plans.checkpoints import STORE_WRITER
from flowsieve.plans.messages import checked_messages
from flowsieve.plans.training import approx_feature_quantiles
from flowsieve.schema import FEATURES, MESSAGE_KEY
from flowsieve.session import new_run_dir, table
from flowsieve.sources.messages import distinct_messages, read_messages

# Training values between two neighbouring cut points are at most 1/256 of all.
DRIFT_BINS = 256

# Messages per hour, how many a committed batch of the store writer covers, and their delays.
SCORING_DELAY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS sent FROM flow_messages),
d AS (SELECT m.topic, m."partition", m."offset", m.sent, min(c.logged_at) AS stored_at
      FROM m LEFT JOIN stream_commits c ON c.query_name = 'store_writer' AND c.state = 'committed' AND c.topic = m.topic
       AND c."partition" = m."partition" AND m."offset" >= c.start_offset AND m."offset" < c.end_offset
      GROUP BY ALL)
SELECT date_trunc('hour', sent) AS hour, count(*) AS messages, count(stored_at) AS stored, count(*) - count(stored_at) AS waiting,
       max(epoch_us(stored_at) - epoch_us(sent)) / 1e6 AS max_delay,
       quantile_disc(epoch_us(stored_at) - epoch_us(sent), 0.95) / 1e6 AS p95_delay
FROM d GROUP BY ALL
"""


def utc_day(time: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))


def scoring_delay(spark: SparkSession, data_dir: str, query_name: str = STORE_WRITER) -> DataFrame:
    """Per UTC hour of message time: messages, those stored and waiting, and how long storing took.

    A message is stored when the first committed batch that covers its offset is logged.
    Delays are in seconds; the 95th percentile is within one part in a thousand of its rank.
    """
    committed = table(spark, data_dir, "stream_commits").where((F.col("query_name") == query_name) & (F.col("state") == "committed")).groupBy(
        "topic", "partition", "start_offset", "end_offset").agg(F.min("logged_at").alias("logged_at"))
    messages = distinct_messages(table(spark, data_dir, "flow_messages").select(*MESSAGE_KEY, "timestamp"))
    stored = assign_ranges(messages.select(*MESSAGE_KEY), committed).groupBy(*MESSAGE_KEY).agg(F.min("logged_at").alias("stored_at"))
    delay = F.unix_micros("stored_at") - F.unix_micros("timestamp")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return messages.join(stored, MESSAGE_KEY, "left").groupBy(hour.alias("hour")).agg(
        F.count("*").alias("messages"), F.count("stored_at").alias("stored"), F.count_if(F.col("stored_at").isNull()).alias("waiting"),
        (F.max(delay) / 1e6).alias("max_delay"), (F.percentile_approx(delay, 0.95, 1000) / 1e6).alias("p95_delay"))


def _count_places(flows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """(day, feature, place, n): how many flows of a day have each feature at or between its cut points."""
    ordered = {c: np.unique(cuts.get(c, [])) for c in FEATURES}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days, day = np.unique(batch.column("day").cast(pa.int32()).to_numpy(), return_inverse=True)
            for feature, at in ordered.items():
                values = batch.column(feature).to_numpy()
                # Odd places are the cut points themselves, even ones the gaps around them.
                place = np.searchsorted(at, values, "left") + np.searchsorted(at, values, "right")
                n = np.bincount(day * (2 * len(at) + 1) + place)
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(days[found // (2 * len(at) + 1)]).cast(pa.date32()), pa.array([feature] * len(found)),
                     pa.array(found % (2 * len(at) + 1)), pa.array(n[found])], names=["day", "feature", "place", "n"])

    return flows.select("day", *FEATURES).mapInArrow(count, "day date, feature string, place long, n long").groupBy("day", "feature", "place").agg(
        F.sum("n").alias("n"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of valid messages and feature: how far its values have moved from the training rows.

    ``distance`` is the largest difference between the two cumulative distributions: 0 for the
    same values, 1 for values that don't overlap, null without training rows. It is measured at
    and right beside the training rows' quantiles, which keeps it within 0.01.
    """
    cuts: dict[str, list[float]] = {}
    for r in approx_feature_quantiles(spark, data_dir, bins=DRIFT_BINS).where("value is not null").collect():
        cuts.setdefault(r.feature, []).append(r.value)
    checked = checked_messages(read_messages(spark, data_dir), f"{new_run_dir(spark, 'feature_drift')}/checked_messages").where("valid")
    live = _count_places(checked.withColumn("day", utc_day(F.col("timestamp"))), cuts)
    training = _count_places(pl.training_rows(table(spark, data_dir, "labelled_flows")).withColumn("day", F.lit("1970-01-01").cast("date")), cuts)

    days = live.select("day", "feature").distinct()
    both = live.select("day", "feature", "place", F.col("n").alias("live"), F.lit(0).cast("long").alias("training")).unionByName(
        days.join(training.drop("day"), "feature").select("day", "feature", "place", F.lit(0).cast("long").alias("live"), F.col("n").alias("training")))
    places = both.groupBy("day", "feature", "place").agg(F.sum("live").alias("live"), F.sum("training").alias("training"))
    whole = Window.partitionBy("day", "feature")
    so_far = whole.orderBy("place")
    share = lambda c: F.try_divide(F.sum(c).over(so_far), F.sum(c).over(whole))
    return places.withColumn("apart", F.abs(share("live") - share("training"))).groupBy("day", "feature").agg(
        F.sum("live").alias("live_flows"), F.sum("training").alias("training_flows"), F.max("apart").alias("distance"))
