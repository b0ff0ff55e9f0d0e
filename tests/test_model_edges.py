"""Model edge cases on small made-up rows."""

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from flowsieve.ml import pipeline as pl


def test_vectors_are_dropped_by_type_not_name(spark):
    schema = T.StructType([
        T.StructField("n_features", T.DoubleType()),
        T.StructField("raw_features", VectorUDT()),
        T.StructField("probability", VectorUDT()),
        T.StructField("prediction", T.DoubleType()),
    ])
    df = spark.createDataFrame([(1.0, Vectors.dense([1.0]), Vectors.dense([0.5, 0.5]), 0.0)], schema)
    assert pl.drop_vectors(df).columns == ["n_features", "prediction"]


def test_label_ties_follow_code_point_order_and_unknowns_get_the_extra_slot(spark):
    train = spark.createDataFrame([("b",), ("a",), ("C",), ("a",), ("b",), ("C",)], "Label string")
    model = StringIndexer(inputCol="Label", outputCol="i", handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(train)
    assert list(model.labelsArray[0]) == ["C", "a", "b"]
    other = spark.createDataFrame([("a",), ("zzz",), (None,)], "Label string")
    assert [r.i for r in model.transform(other).collect()] == [1.0, 3.0, 3.0]


def test_class_weights_balance_rows(spark):
    train = spark.createDataFrame([("x",)] * 6 + [("y",)] * 2, "Label string")
    w = {r.label: (r.rows, r.weight) for r in pl.class_weights(train).collect()}
    assert w == {"x": (6, 8 / (2 * 6)), "y": (2, 8 / (2 * 2))}
