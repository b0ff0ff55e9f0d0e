"""How unlike known traffic a flow is, learned from flows of one kind only.

Features span many orders of magnitude, so each is read on a logarithmic scale. A flow's
deviation is the sum, over all features, of its squared distance from the mean in standard
deviations. Its score is the share of the known flows that deviate less.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.schema import FEATURES

# Scores are right to within one part in this number.
LEVELS = 1_000
# A feature that hardly varies among the known flows is measured in plain logarithmic units.
LEAST_SPREAD = 1e-6


def _scaled(feature: str) -> Column:
    return F.signum(feature) * F.log1p(F.abs(feature))


@dataclass(frozen=True)
class NoveltyDetector:
    """``means`` and ``spreads`` by feature; ``shares`` of known flows below each of the ``levels``."""

    means: list[float]
    spreads: list[float]
    levels: list[float]
    shares: list[float]

    def score(self, flows: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, to flows with finite features."""
        levels = Bucketizer(splits=[-math.inf, *self.levels, math.inf], inputCol="_deviation", outputCol="_level")
        found = levels.transform(flows.withColumn("_deviation", _deviation(self.means, self.spreads)))
        share = F.element_at(F.lit([0.0, *self.shares]), F.col("_level").cast("int") + 1)
        return found.withColumn("score", share).drop("_deviation", "_level")


def _deviation(means: list[float], spreads: list[float]) -> Column:
    terms = [F.pow((_scaled(c) - F.lit(m)) / F.lit(s), F.lit(2.0)) for c, m, s in zip(FEATURES, means, spreads)]
    return F.aggregate(F.array(*terms), F.lit(0.0), lambda total, term: total + term)


def fit(known: DataFrame) -> NoveltyDetector:
    """Learn from ``known`` flows, whose features are all finite."""
    row = known.agg(F.count("*").alias("n"), F.array(*(F.avg(_scaled(c)) for c in FEATURES)).alias("means"),
                    F.array(*(F.stddev_pop(_scaled(c)) for c in FEATURES)).alias("spreads")).first()
    if not row.n:
        raise ValueError("no flows to learn from: the detector needs flows of the known kind with finite features")
    spreads = [s if s > LEAST_SPREAD else 1.0 for s in row.spreads]
    deviations = known.select(_deviation(row.means, spreads).alias("deviation"))
    cuts = deviations.agg(F.percentile_approx("deviation", [i / LEVELS for i in range(LEVELS + 1)], 10 * LEVELS)).first()[0]
    # Each cut has a level of its own, so that flows equal to it don't count as below it.
    levels = sorted({x for c in cuts for x in (c, math.nextafter(c, math.inf))})
    places = Bucketizer(splits=[-math.inf, *levels, math.inf], inputCol="deviation", outputCol="level").transform(deviations)
    counts = {int(r.level): r["count"] for r in places.groupBy("level").count().collect()}
    shares, below = [], 0
    for i in range(len(levels)):
        below += counts.get(i, 0)
        shares.append(below / row.n)
    return NoveltyDetector(row.means, spreads, levels, shares)


def save(spark: SparkSession, detector: NoveltyDetector, path: str) -> None:
    spark.createDataFrame([tuple(asdict(detector).values())], ", ".join(f"{name} array<double>" for name in asdict(detector))).write.parquet(path)


def load(spark: SparkSession, path: str) -> NoveltyDetector:
    return NoveltyDetector(**spark.read.parquet(path).first().asDict())
