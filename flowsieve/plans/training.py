"""Jobs over the labelled training export: label index, scaling, weights, the forest and
its evaluation.

Each job takes a Spark session and the folder holding ``labelled_flows`` and returns a
DataFrame. The training split is fixed: distinct ``flow_uid`` rows with finite features
and a label, held out when ``flow_uid % 5 == 0``. Jobs that need the fitted forest share
one model per input (see :func:`flowsieve.ml.pipeline.trained_model`).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.jsonenc import encode_struct
from flowsieve.functions.names import plain_label
from flowsieve.functions.verdict import verdict_by_label
from flowsieve.ml import pipeline as pl
from flowsieve.schema import FEATURES, LABEL, LABEL_INDEX, PREDICTION, RAW_FEATURE_NAMES
from flowsieve.session import new_run_dir, table

SAFE_LABEL = "BENIGN"
QUANTILE_BINS = 32

# Reference SQL (DuckDB) over a view named labelled_flows: the training rows are distinct
# flows with a label, all 78 features finite, and flow_uid % 5 <> 0.
TRAINING_ROWS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (flow_uid) * FROM labelled_flows), "
    "t AS (SELECT * FROM d WHERE Label IS NOT NULL AND flow_uid % 5 <> 0 AND "
    + " AND ".join(f"isfinite({c})" for c in FEATURES) + ") "
)

# Training labels by falling count, ties in code-point order, numbered from 0.
FIT_LABEL_INDEX_SQL = TRAINING_ROWS_SQL + (
    "SELECT Label AS label, count(*) AS rows, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, Label) - 1 AS DOUBLE) AS label_index "
    "FROM t GROUP BY Label"
)

# Balanced weight N / (K * n) per training label.
CLASS_WEIGHTS_SQL = TRAINING_ROWS_SQL + (
    "SELECT Label AS label, count(*) AS rows, "
    "(SELECT count(*) FROM t) / ((SELECT count(DISTINCT Label) FROM t) * count(*)) AS weight "
    "FROM t GROUP BY Label"
)

# Sample standard deviation of each feature over the training rows.
FEATURE_STD_DEVS_SQL = TRAINING_ROWS_SQL + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature, stddev_samp({c}) AS std FROM t"
    for i, c in enumerate(FEATURES)
)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labelled_flows")


def _fit_indexer(train: DataFrame):
    return StringIndexer(inputCol=LABEL, outputCol=LABEL_INDEX, handleInvalid="keep",
                         stringOrderType="frequencyDesc").fit(train)


def _quarantine(df: DataFrame, spark: SparkSession, job: str) -> str:
    """Write rows set aside by ``job`` to a quarantine table of their own."""
    path = os.path.join(new_run_dir(spark, job), "quarantine")
    df.write.mode("errorifexists").parquet(path)
    return path


def fit_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training labels numbered from 0 by falling count (ties by code-point order)."""
    train = pl.training_rows(_labelled(spark, data_dir))
    indexer = _fit_indexer(train)
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return indexer.transform(counts).select(
        F.col(LABEL).alias("label"), "rows", F.col(LABEL_INDEX).alias("label_index")
    )


def apply_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct labelled flow with its label index; unseen or missing labels get K."""
    labelled = _labelled(spark, data_dir)
    indexer = _fit_indexer(pl.training_rows(labelled))
    flows = pl.distinct_flows(labelled).select("flow_uid", LABEL)
    return indexer.transform(flows).select("flow_uid", LABEL, LABEL_INDEX)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid flow's 78 features packed in model order; invalid rows are quarantined."""
    flows = pl.distinct_flows(_labelled(spark, data_dir))
    _quarantine(flows.where(~pl.all_finite()), spark, "assemble_feature_vectors")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vec", handleInvalid="error")
    return assembler.transform(flows.where(pl.all_finite()).select("flow_uid", *FEATURES)).select(
        "flow_uid", vector_to_array("vec").alias("features")
    )


def feature_std_devs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over the training rows, in one pass."""
    train = pl.training_rows(_labelled(spark, data_dir))
    stds = train.agg(*[F.stddev_samp(c).alias(c) for c in FEATURES])
    return stds.select(
        F.posexplode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("std")) for c in FEATURES
        ])).alias("position", "s")
    ).select(F.col("position").cast("int"), "s.feature", "s.std")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid flow's features divided by the training deviations, as the model scales."""
    std = {r.feature: r.std for r in feature_std_devs(spark, data_dir).collect()}
    factor = {c: 1 / s if s else s for c, s in std.items()}  # a constant feature scales to 0
    return pl.valid_flows(_labelled(spark, data_dir)).select(
        "flow_uid", F.array(*(F.col(c) * F.lit(factor[c]).cast("double") for c in FEATURES)).alias("scaled")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight ``N / (K * n)`` per training label."""
    return pl.class_weights(pl.training_rows(_labelled(spark, data_dir)))


def weighted_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with its label index and balanced class weight."""
    train = pl.training_rows(_labelled(spark, data_dir))
    indexer = _fit_indexer(train)
    weighted = pl.with_class_weights(train.select("flow_uid", LABEL))
    return indexer.transform(weighted).select("flow_uid", LABEL, LABEL_INDEX, pl.WEIGHT)


def train_flow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the four-stage model; score the held-out rows with it."""
    model, _ = pl.trained_model(spark, data_dir)
    held = pl.holdout_rows(_labelled(spark, data_dir))
    scored = pl.score(held, model)
    return scored.select(
        "flow_uid", LABEL, PREDICTION, pl.label_at(model, F.col(PREDICTION)).alias("predicted_label")
    )


def forest_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities (one per label index, the last for unknown labels) of held-out rows."""
    model, _ = pl.trained_model(spark, data_dir)
    held = pl.holdout_rows(_labelled(spark, data_dir)).drop(LABEL)
    return pl.probabilities(held, model).select("flow_uid", "probability", PREDICTION)


def choose_alarm_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """False alarms and caught attacks on held-out flows, for each percent of certainty to ask for.

    A flow raises an alarm when the probabilities of all attack labels add up to at least the
    percentage. The smallest one with false alarms on at most 1% of the benign flows is ``chosen``.
    """
    model, _ = pl.trained_model(spark, data_dir)
    attack_slots = [i for i, label in enumerate(pl.labels_of(model)) if label.strip().upper() != SAFE_LABEL]
    certainty = reduce(Column.__add__, [F.get("probability", F.lit(i)) for i in attack_slots], F.lit(0.0))
    levels = F.lit([p / 100 for p in range(101)])
    # The highest percentage that each flow reaches: one pass over the flows, at most 202 groups.
    reached = F.size(F.filter(levels, lambda level: level <= F.col("certainty"))) - 1
    benign = plain_label(F.col("label")) == SAFE_LABEL
    held = pl.probabilities(pl.holdout_rows(_labelled(spark, data_dir)).withColumnRenamed(LABEL, "label"), model)
    counts = held.select("label", certainty.alias("certainty")).groupBy(reached.alias("percent")).agg(
        F.count_if(benign).alias("benign"), F.count_if(~benign).alias("attack"))
    percents = spark.range(101).select(F.col("id").cast("int").alias("percent")).join(counts, "percent", "left").fillna(0)
    everything, from_here = Window.partitionBy(), Window.orderBy(F.desc("percent"))
    rows = percents.select("percent", F.sum("benign").over(everything).alias("benign_flows"), F.sum("attack").over(everything).alias("attack_flows"),
                         F.sum("benign").over(from_here).alias("false_alarms"), F.sum("attack").over(from_here).alias("caught"))
    quiet = F.when(F.col("false_alarms") * 100 <= F.col("benign_flows"), F.col("percent"))
    return rows.withColumn("chosen", F.col("percent").eqNullSafe(F.min(quiet).over(everything)))


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, load it back and score every valid flow with both.

    Both models run in one projection chain, so the comparison needs no join.
    """
    model, _ = pl.trained_model(spark, data_dir)
    path = pl.save(model, os.path.join(new_run_dir(spark, "save_and_reload_model"), "model"))
    reloaded = pl.load(path)
    flows = pl.valid_flows(_labelled(spark, data_dir)).select("flow_uid", *FEATURES)
    before = pl.score(flows, model).withColumnRenamed(PREDICTION, "prediction_before")
    after = pl.score(before, reloaded).withColumnRenamed(PREDICTION, "prediction_after")
    return after.select("flow_uid", "prediction_before", "prediction_after")


_STAGE_KINDS = {
    "StringIndexerModel": "label_indexer",
    "VectorAssembler": "assembler",
    "StandardScalerModel": "scaler",
    "RandomForestClassificationModel": "random_forest",
}


def model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's stages in order, with their kind and output column."""
    _, path = pl.trained_model(spark, data_dir)
    model = pl.load(path)
    rows = []
    for i, stage in enumerate(model.stages):
        kind = _STAGE_KINDS.get(type(stage).__name__, type(stage).__name__)
        out = stage.getPredictionCol() if kind == "random_forest" else stage.getOutputCol()
        rows.append((i, kind, out))
    return spark.createDataFrame(rows, "stage int, kind string, output string")


def score_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid distinct labelled flow; invalid rows are quarantined."""
    model, _ = pl.trained_model(spark, data_dir)
    flows = pl.distinct_flows(_labelled(spark, data_dir))
    _quarantine(flows.where(~pl.all_finite()), spark, "score_labelled_flows")
    scored = pl.score(flows.where(pl.all_finite()).drop(LABEL), model)
    return scored.select(
        "flow_uid", PREDICTION, pl.label_at(model, F.col(PREDICTION)).alias("predicted_label")
    )


def _holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_flow_classifier(spark, data_dir).select(
        F.col(LABEL).alias("label"), "predicted_label"
    )


def holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows counted by true label and predicted label."""
    return _holdout_predictions(spark, data_dir).groupBy("label", "predicted_label").agg(
        F.count(F.lit(1)).alias("rows")
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per held-out label, with its support."""
    pairs = _holdout_predictions(spark, data_dir).groupBy("label", "predicted_label").agg(
        F.count(F.lit(1)).alias("rows")
    ).cache()
    truth = pairs.groupBy("label").agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("predicted_label"), F.col("rows")).otherwise(0)).alias("tp"),
    )
    predicted = pairs.where(F.col("predicted_label").isNotNull()).groupBy(
        F.col("predicted_label").alias("label")
    ).agg(F.sum("rows").alias("predicted"))
    m = truth.join(predicted, "label", "left")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    recall = F.col("tp") / F.col("support")
    return m.select(
        "label",
        F.col("support").cast("long"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).select(
        "label", "support", "precision", "recall",
        F.when(F.col("precision").isNull() | ((F.col("precision") + F.col("recall")) == 0), None)
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .alias("f1"),
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's normalised mean impurity decrease per feature, in column order."""
    model, _ = pl.trained_model(spark, data_dir)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(FEATURES, imp))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             bins: int = QUANTILE_BINS, accuracy: int = 1_000) -> DataFrame:
    """The ``bins - 1`` equal-count cut points of each feature over the training rows.

    Each task sketches its own rows, and the sketches of a feature meet in a task of their
    own; the rank error is at most ``n / accuracy``.
    """
    train = pl.training_rows(_labelled(spark, data_dir))
    qs = [q / bins for q in range(1, bins)]
    values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES
    ])).alias("f")).select("f.*")
    cuts = values.groupBy("feature").agg(F.percentile_approx("value", qs, accuracy).alias("cuts"))
    return cuts.select("feature", F.posexplode("cuts").alias("i", "value")).select(
        "feature", (F.col("i") + 1).cast("int").alias("q"), "value")


def named_verdicts(spark: SparkSession, data_dir: str, safe_label: str = SAFE_LABEL) -> DataFrame:
    """Verdicts from the predicted label's name: only ``safe_label`` is safe."""
    model, _ = pl.trained_model(spark, data_dir)
    flows = pl.valid_flows(_labelled(spark, data_dir)).drop(LABEL)
    scored = pl.score(flows, model).select(
        "flow_uid", pl.label_at(model, F.col(PREDICTION)).alias("predicted_label")
    )
    return scored.select("flow_uid", "predicted_label",
                         verdict_by_label(F.col("predicted_label"), safe_label).alias("verdict"))


def encode_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct labelled flow as the producer's JSON payload keyed by raw names."""
    flows = pl.distinct_flows(_labelled(spark, data_dir))
    return flows.select(
        "flow_uid",
        encode_struct([(raw, F.col(clean)) for raw, clean in zip(RAW_FEATURE_NAMES, FEATURES)])
        .alias("payload"),
    )


def flow_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each capture day's mix of labels is from the mix the model was trained on.

    ``day_drift`` is half the sum of the differences in share over all labels: 0 for the same
    mix, 1 for one without a common label.
    """
    labelled = _labelled(spark, data_dir)
    day = F.to_date(F.to_utc_timestamp("captured_at", F.current_timezone()))
    flows = labelled.where(F.col(LABEL).isNotNull()).select("flow_uid", day.alias("day"), F.col(LABEL).alias("label")).dropDuplicates(["flow_uid"])
    counts = flows.groupBy("day", "label").agg(F.count("*").alias("flows"))
    training = pl.training_rows(labelled).groupBy(F.col(LABEL).alias("label")).agg(F.count("*").alias("rows"))
    everything = Window.partitionBy()
    shares = training.select("label", (F.col("rows") / F.sum("rows").over(everything)).alias("training_share"))
    # One row holds all labels, so that every day gets each of them.
    labels = counts.select("label").union(shares.select("label")).agg(F.collect_set("label").alias("labels"), F.lit(1).alias("one"))
    grid = counts.select("day").distinct().withColumn("one", F.lit(1)).join(labels, "one").select("day", F.explode("labels").alias("label"))
    trained = shares.agg((F.count("*") > 0).alias("trained"), F.lit(1).alias("one"))
    per_day = Window.partitionBy("day")
    mixes = grid.join(counts, ["day", "label"], "left").join(shares, "label", "left").withColumn("one", F.lit(1)).join(trained, "one").select(
        "day", "label", F.coalesce("flows", F.lit(0)).alias("flows"),
        F.when(F.col("trained"), F.coalesce("training_share", F.lit(0.0))).alias("training_share"))
    mixes = mixes.withColumn("share", F.col("flows") / F.sum("flows").over(per_day))
    return mixes.withColumn("day_drift", F.sum(F.abs(F.col("share") - F.col("training_share"))).over(per_day) / 2).select(
        "day", "label", "flows", "share", "training_share", "day_drift")
