"""Reasons for a forest's verdict: how much each feature of a flow moved it towards its class.

Every tree node knows which share of its training rows has the predicted class. Along a flow's
path each split changes this share, and the change counts for the feature that is split on.
Root shares and changes, averaged over the trees, add up to the forest's probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.ml.pipeline import drop_vectors
from flowsieve.schema import FEATURES, PREDICTION, SCALED_VECTOR


class Forest(NamedTuple):
    """The nodes of all trees in a row; a leaf's children are the leaf itself."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    shares: np.ndarray  # by node and class
    depth: int


def read_forest(spark: SparkSession, model_path: str) -> Forest:
    """The trees of a saved pipeline; like the loaded model, they are as large as its settings allow."""
    nodes = spark.read.parquet(f"{model_path}/stages/3_*/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    first = np.arange(len(nodes)) - nodes.id.to_numpy()  # each node's root: ids count from 0 in every tree
    child = lambda c: np.where(nodes[c] < 0, np.arange(len(nodes)), first + nodes[c])
    left, right = child("leftChild"), child("rightChild")
    rows = np.stack(nodes.impurityStats.to_numpy())
    depth, level = 0, np.unique(first)
    while (left[level] != level).any():
        depth, level = depth + 1, np.unique(np.concatenate([left[level], right[level]]))
    threshold = [s["leftCategoriesOrThreshold"][0] if len(s["leftCategoriesOrThreshold"]) else 0.0 for s in nodes.split]
    feature = np.array([max(s["featureIndex"], 0) for s in nodes.split])
    return Forest(np.unique(first), left, right, feature, np.array(threshold), rows / rows.sum(axis=1, keepdims=True), depth)


def contributions(forest: Forest, flows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each flow's average share at the roots, and what each feature adds to it, for its class."""
    rows, added = np.arange(len(flows)), np.zeros(flows.shape)
    for root in forest.roots:
        node = np.full(len(flows), root)
        for _ in range(forest.depth):
            feature = forest.feature[node]
            child = np.where(flows[rows, feature] <= forest.threshold[node], forest.left[node], forest.right[node])
            added[rows, feature] += forest.shares[child, classes] - forest.shares[node, classes]
            node = child
    return forest.shares[forest.roots].mean(axis=0)[classes], added / len(forest.roots)


def explain(flows: DataFrame, model: PipelineModel, forest: Forest) -> DataFrame:
    """Scored flows with ``probability`` of the predicted class, ``base``, ``contributions`` and ``main_reason``.

    ``contributions`` are in feature order; ``main_reason`` names the largest, the first of equal ones.
    """
    def reasons(scaled: pd.Series, prediction: pd.Series) -> pd.DataFrame:
        base, added = contributions(forest, np.stack(scaled.to_numpy()), prediction.to_numpy().astype(int))
        return pd.DataFrame({"base": base, "contributions": list(added)})

    scored = model.transform(flows).withColumn("probability", F.get(vector_to_array("probability"), F.col(PREDICTION).cast("int")))
    udf = F.pandas_udf(reasons, "base double, contributions array<double>")
    scored = scored.withColumn("reasons", udf(vector_to_array(SCALED_VECTOR), PREDICTION))
    largest = F.array_position("reasons.contributions", F.array_max("reasons.contributions")).cast("int")
    return drop_vectors(scored).select("*", "reasons.*", F.element_at(F.lit(FEATURES), largest).alias("main_reason")).drop("reasons")
