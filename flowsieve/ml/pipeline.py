"""The four-stage flow classifier: label index, feature assembly, scaling, weighted forest.

Training and scoring are plain Spark ML: ``StringIndexer`` numbers labels by falling
frequency and keeps one extra slot for unknown labels, ``VectorAssembler`` packs the 78
features, ``StandardScaler`` divides by the sample standard deviation without centring,
and ``RandomForestClassifier`` trains on balanced class weights. Every step is a
distributed Spark job; the driver only holds the fitted model.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.schema import FEATURES, LABEL, LABEL_INDEX, PREDICTION, RAW_VECTOR, SCALED_VECTOR, WEIGHT
from flowsieve.session import is_finite, table, table_path, work_root

# Forest settings of the production model.
NUM_TREES = 100
MAX_DEPTH = 5
MAX_BINS = 32
SEED = 42
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    seed: int = SEED


def all_finite(features: list[str] | None = None) -> Column:
    """True when every feature is non-null, not NaN and finite."""
    cols = FEATURES if features is None else features
    return reduce(lambda a, b: a & b, [is_finite(F.col(c)) for c in cols])


def bad_feature_count(features: list[str] | None = None) -> Column:
    """How many features are null, NaN or infinite."""
    cols = FEATURES if features is None else features
    return reduce(
        lambda a, b: a + b,
        [F.when(is_finite(F.col(c)), 0).otherwise(1) for c in cols],
    ).cast("int")


def distinct_flows(labelled: DataFrame) -> DataFrame:
    """Labelled flows, each ``flow_uid`` once (rows sharing an id are exact copies)."""
    return labelled.dropDuplicates(["flow_uid"])


def valid_flows(labelled: DataFrame) -> DataFrame:
    """Distinct flows whose 78 features are all finite: the rows a model may see."""
    return distinct_flows(labelled).where(all_finite())


def training_rows(labelled: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Valid labelled flows outside the hold-out (``flow_uid % modulus != 0``)."""
    return valid_flows(labelled).where(
        F.col(LABEL).isNotNull() & (F.col("flow_uid") % modulus != 0)
    )


def holdout_rows(labelled: DataFrame, modulus: int = HOLDOUT_MODULUS) -> DataFrame:
    """Valid labelled flows kept out of training (``flow_uid % modulus == 0``)."""
    return valid_flows(labelled).where(
        F.col(LABEL).isNotNull() & (F.col("flow_uid") % modulus == 0)
    )


def class_weights(train: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Balanced weight per label: ``N / (K * n)``, one row per label (``label, rows, weight``).

    One aggregation with map-side combine; the global totals come from a window over
    the K label rows only.
    """
    counts = train.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    return counts.select(
        "label",
        "rows",
        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias(WEIGHT),
    )


def with_class_weights(train: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Attach each training row's balanced class weight (a join on the K label rows).

    The labels are sent to every task: joined by a shuffle, all rows of the most frequent one
    would meet in a single task.
    """
    weights = class_weights(train, label_col).select(
        F.col("label").alias(label_col), F.col(WEIGHT)
    )
    return train.join(F.broadcast(weights), label_col)


def build_pipeline(features: list[str] | None = None, params: ForestParams = ForestParams()) -> Pipeline:
    cols = FEATURES if features is None else features
    return Pipeline(stages=[
        StringIndexer(inputCol=LABEL, outputCol=LABEL_INDEX, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=cols, outputCol=RAW_VECTOR, handleInvalid="error"),
        StandardScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR, withMean=False, withStd=True),
        RandomForestClassifier(
            featuresCol=SCALED_VECTOR, labelCol=LABEL_INDEX, weightCol=WEIGHT,
            predictionCol=PREDICTION, numTrees=params.num_trees, maxDepth=params.max_depth,
            maxBins=params.max_bins, impurity="gini", seed=params.seed,
        ),
    ])


def fit(train: DataFrame, features: list[str] | None = None,
        params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the four stages on training rows (which must hold the features and ``Label``).

    Raises ``ValueError`` when there is no row to train on (every labelled flow lacks a
    label or has a null, NaN or infinite feature).
    """
    # With just these columns, the rows and the label counts that weigh them need the same
    # de-duplicated flows, so that Spark reads and shuffles the flows once for both.
    rows = train.select(LABEL, *(FEATURES if features is None else features))
    # The indexer, the scaler and the forest each pass over the input; keep the weighted
    # rows for the fit instead of re-deriving them (de-duplication, validity, weights)
    # every pass. Lost blocks are recomputed from the lineage.
    weighted = with_class_weights(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if weighted.limit(1).count() == 0:
            raise ValueError("no valid labelled flows to train on: every row lacks a label "
                             "or has a null, NaN or infinite feature")
        return build_pipeline(features, params).fit(weighted)
    finally:
        weighted.unpersist()


def save(model: PipelineModel, path: str) -> str:
    """Save to a new folder; an existing folder is never replaced."""
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    """Load a saved model; fails when it is missing or lacks a stage's fitted state."""
    model = PipelineModel.load(path)
    kinds = [type(s).__name__ for s in model.stages]
    expected = ["StringIndexerModel", "VectorAssembler", "StandardScalerModel",
                "RandomForestClassificationModel"]
    if kinds != expected:
        raise ValueError(f"saved model at {path} has stages {kinds}, expected {expected}")
    return model


def labels_of(model: PipelineModel) -> list[str]:
    """Training labels by index (index K, the unknown slot, has no label)."""
    return list(model.stages[0].labelsArray[0])


def label_at(model: PipelineModel, index: Column) -> Column:
    """The training label at a class index; null for the unknown slot."""
    labels = labels_of(model)
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return F.try_element_at(arr, (index + 1).cast("int"))


def drop_vectors(df: DataFrame) -> DataFrame:
    """Remove ML vector columns by type, keeping every scalar column whatever its name."""
    return df.select([f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)])


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the pipeline to valid rows and drop its vectors: one row per input row.

    Narrow projections only, so scoring adds no shuffle to the plan.
    """
    return drop_vectors(model.transform(df))


def probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Scored rows keeping the class probabilities as an array (one entry per class index)."""
    out = model.transform(df).withColumn("probability", vector_to_array("probability"))
    return drop_vectors(out)


def missing_inputs(columns: list[str], model: PipelineModel) -> list[str]:
    """Inputs of the model's first assembler stage that ``columns`` lacks (case-sensitive)."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c for c in stage.getInputCols() if c not in columns]
    return []


def require_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Pass ``df`` through, or stop with an error naming the model inputs it lacks."""
    missing = missing_inputs(df.columns, model)
    if missing:
        raise ValueError(f"the flows lack {', '.join(missing)}; add these columns, or score with a model that does without them")
    return df


# Fitted models of this process (and where they are saved), by training input and settings.
_MODELS: dict[str, tuple[PipelineModel, str]] = {}


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Identify a table's current content by path, size and modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    mtime = fs.getFileStatus(hpath).getModificationTime()
    return f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|{summary.getFileCount()}|{mtime}"


def model_dir(spark: SparkSession, key: str) -> str:
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "flowsieve", "forests", digest)


def trained_model(spark: SparkSession, data_dir: str,
                  params: ForestParams = ForestParams()) -> tuple[PipelineModel, str]:
    """The model trained on ``labelled_flows`` of ``data_dir``, and where it is saved.

    Trains once per input content and settings: the newest complete model saved earlier
    for the same table content is loaded instead of refitted, as the scoring jobs do at
    start-up. Each fit is saved to a folder of its own.
    """
    key = f"labelled_flows|{_fingerprint(spark, table_path(data_dir, 'labelled_flows'))}|{params}"
    base = model_dir(spark, key)
    cached = _MODELS.get(key)
    if cached is not None:
        return cached
    found = newest_version(spark, base)
    if found is None:
        model = fit(training_rows(table(spark, data_dir, "labelled_flows")), params=params)
        found = (model, save_version(model, base))
    _MODELS[key] = found
    return found


def save_version(model: PipelineModel, folder: str) -> str:
    """Save to a new subfolder of ``folder``, whose name sorts after the earlier ones."""
    return save(model, os.path.join(folder, f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"))


def newest_version(spark: SparkSession, folder: str) -> tuple[PipelineModel, str] | None:
    """The newest complete model in ``folder``, and where it lies."""
    for candidate in sorted(_subfolders(spark, folder), reverse=True):
        try:
            return load(candidate), candidate
        except Exception:
            continue
    return None


def put_into_service(model: PipelineModel, reserve: PipelineModel, service: str) -> None:
    """Make ``model`` the one that :func:`in_service` finds, and keep ``reserve`` for going back."""
    save_version(reserve, os.path.join(service, "reserve"))
    save_version(model, os.path.join(service, "current"))


def in_service(spark: SparkSession, service: str, kind: str = "current") -> PipelineModel:
    """The model in service, or with ``kind="reserve"`` the one kept for going back."""
    found = newest_version(spark, os.path.join(service, kind))
    if found is None:
        raise ValueError(f"{service} has no {kind} model; promote one first")
    return found[0]


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()]
