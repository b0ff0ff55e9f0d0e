"""Jobs that help analysts beyond the classifier's verdict: attacks of unknown kinds, and known
flows to compare a suspicious one with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.names import plain_label
from flowsieve.ml import novelty
from flowsieve.ml import pipeline as pl
from flowsieve.ml.neighbours import nearest_points
from flowsieve.plans.messages import valid_messages
from flowsieve.plans.training import SAFE_LABEL
from flowsieve.schema import FEATURES, LABEL, MESSAGE_KEY, PREDICTION
from flowsieve.session import new_run_dir, table

# A flow is unusual when this share of the benign training flows is less so.
UNUSUAL = 0.99
NEIGHBOURS = 5


def find_unknown_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unlike all benign training flows each valid message is, beside the classifier's label.

    Messages that are ``unusual`` yet predicted benign may be attacks of a kind that the
    classifier never saw. The detector learns from benign flows only, and is saved for later use.
    """
    model, _ = pl.trained_model(spark, data_dir)
    benign = pl.training_rows(table(spark, data_dir, "labelled_flows")).where(plain_label(F.col(LABEL)) == SAFE_LABEL)
    path = f"{new_run_dir(spark, 'find_unknown_attacks')}/detector"
    novelty.save(spark, novelty.fit(benign), path)
    flows = valid_messages(spark, data_dir, "find_unknown_attacks").select(*MESSAGE_KEY, *FEATURES)
    scored = pl.score(novelty.load(spark, path).score(flows), model)
    return scored.select(*MESSAGE_KEY, plain_label(pl.label_at(model, F.col(PREDICTION))).alias("predicted_label"),
                         "score", (F.col("score") > UNUSUAL).alias("unusual"))


def similar_known_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five labelled flows most like each stored malicious prediction, nearest first.

    Features are measured in standard deviations of the known flows; those that never vary there
    are left out. Equal predictions of equal flows count once, under their smallest ``_id``.
    """
    known = pl.valid_flows(table(spark, data_dir, "labelled_flows")).where(F.col(LABEL).isNotNull())
    spread = known.agg(*(F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(c) for c in FEATURES)).first()
    axes = [c for c in FEATURES if spread[c]]
    scaled = [(F.col(c) / F.lit(spread[c])).alias(c) for c in axes]
    malicious = table(spark, data_dir, "prediction_docs").where(pl.all_finite() & ~F.col(PREDICTION).eqNullSafe(F.lit(0.0)))
    suspects = malicious.groupBy(*FEATURES, PREDICTION).agg(F.min("_id").alias("_id"))
    found = nearest_points(suspects.select("_id", *scaled), known.select("flow_uid", *scaled), "_id", "flow_uid", axes, NEIGHBOURS,
                           new_run_dir(spark, "similar_known_flows"))
    return found.join(known.select("flow_uid", F.col(LABEL).alias("label")), "flow_uid").select("_id", "position", "flow_uid", "label", "distance")
