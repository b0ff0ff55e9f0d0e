"""Jobs that judge labelled flows by models which never saw them: how a model ages, whether a
retrained one is better, and which labels are probably wrong."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.names import plain_label
from flowsieve.ml import pipeline as pl
from flowsieve.plans.monitoring import utc_day
from flowsieve.schema import FEATURES, LABEL, PREDICTION
from flowsieve.session import materialize, new_run_dir, table

FOLDS = 5


def clean_labels(labelled: DataFrame) -> DataFrame:
    """Valid distinct flows with their label in upper case, without outer white space; blank ones go."""
    return pl.valid_flows(labelled).withColumn(LABEL, plain_label(F.col(LABEL))).where(F.col(LABEL) != "")


def _judge(flows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted_label`` of ``model``; the flows' own is ``label``."""
    scored = pl.score(flows.withColumnRenamed(LABEL, "label"), model)
    return scored.withColumn("predicted_label", pl.label_at(model, F.col(PREDICTION)))


def _fit(training: DataFrame) -> PipelineModel:
    return pl.fit(training.select(LABEL, *FEATURES))


def _flows_by_day(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, list[date]]:
    """Valid flows with a clean label and their capture ``day``, and all days in order."""
    flows = clean_labels(table(spark, data_dir, "labelled_flows")).select(utc_day(F.col("captured_at")).alias("day"), LABEL, *FEATURES)
    flows = materialize(flows, f"{new_run_dir(spark, job)}/flows")
    return flows, sorted(r.day for r in flows.select("day").distinct().collect())


def model_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the earlier half of the capture days recognises the flows of each later day.

    One row per later day and label, with the label's flows in training, those tested and those
    recognised. With fewer than two days of flows there is nothing to test, and no row.
    """
    flows, days = _flows_by_day(spark, data_dir, "model_aging")
    if len(days) < 2:
        return spark.createDataFrame([], "day date, label string, training_flows long, tested_flows long, correct long")
    later = F.col("day") >= F.lit(days[(len(days) + 1) // 2])
    known = flows.where(~later).groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("training_flows"))
    tested = _judge(flows.where(later), _fit(flows.where(~later))).groupBy("day", "label").agg(
        F.count("*").alias("tested_flows"), F.count_if(F.col("label") == F.col("predicted_label")).alias("correct"))
    return tested.join(known, "label", "left").select(
        "day", "label", F.coalesce("training_flows", F.lit(0)).alias("training_flows"), "tested_flows", "correct")


def promote_retrained_model(spark: SparkSession, data_dir: str, service: str | None = None) -> DataFrame:
    """Retrain on newer flows, and put the better of the old and the new model into service.

    The current model knows the earlier half of the capture days, the candidate all but the last.
    Both judge the last day's flows. The candidate is promoted if its recall, a plain mean over
    the labels, is higher. ``score_flow_stream`` scores with the promoted model when given the
    same ``service`` folder; the other one is kept there for going back. With fewer than two days
    nothing can be tested: there is no row, and no model changes.
    """
    flows, days = _flows_by_day(spark, data_dir, "promote_retrained_model")
    schema = "model string, training_flows long, tested_flows long, correct long, recall double, promoted boolean"
    if len(days) < 2:
        return spark.createDataFrame([], schema)
    tested = flows.where(F.col("day") == days[-1])
    known_until = {"current": days[(len(days) + 1) // 2 - 1], "candidate": days[-2]}
    models, results = {}, {}
    for name, day in known_until.items():
        training = flows.where(F.col("day") <= day)
        models[name] = _fit(training)
        by_label = _judge(tested, models[name]).groupBy("label").agg(
            F.count("*").alias("flows"), F.count_if(F.col("label") == F.col("predicted_label")).alias("correct"))
        total = by_label.agg(F.sum("flows"), F.sum("correct"), F.avg(F.col("correct") / F.col("flows"))).first()
        results[name] = (name, training.count(), *total)
    recall = {name: r[-1] for name, r in results.items()}
    better, other = ("candidate", "current") if recall["candidate"] > recall["current"] else ("current", "candidate")
    pl.put_into_service(models[better], models[other], service or new_run_dir(spark, "models_in_service"))
    return spark.createDataFrame([(*r, name == better) for name, r in results.items()], schema)


def find_mislabelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each flow whose label a model fitted on other flows disagrees with.

    Flows are dealt into five folds by their features, so that a flow's copies under other ids
    never train the model that judges it. Stops with an error if all flows are in one fold.
    """
    # Adding zero makes a negative zero a plain one, which equals it but hashes differently.
    fold = F.pmod(F.xxhash64(*(F.col(c) + F.lit(0.0) for c in FEATURES)), F.lit(FOLDS)).cast("int")
    flows = clean_labels(table(spark, data_dir, "labelled_flows")).select("flow_uid", fold.alias("fold"), LABEL, *FEATURES)
    flows = materialize(flows, f"{new_run_dir(spark, 'find_mislabelled_flows')}/flows")
    folds = [r.fold for r in flows.select("fold").distinct().collect()]
    if not folds:
        return spark.createDataFrame([], "flow_uid long, label string, fold int, predicted_label string, suspect boolean")
    judged = [_judge(flows.where(F.col("fold") == f), _fit(flows.where(F.col("fold") != f))) for f in sorted(folds)]
    return reduce(DataFrame.unionByName, [j.select("flow_uid", "label", "fold", "predicted_label") for j in judged]).withColumn(
        "suspect", ~F.col("label").eqNullSafe(F.col("predicted_label")))
