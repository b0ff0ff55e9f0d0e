"""Jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from flowsieve.plans import store, training


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_store_jobs_keep_keys_unique(spark, odd):
    docs = spark.read.parquet(f"{odd}/prediction_docs.parquet").count()
    dedupe = store.dedupe_replayed_predictions(spark, odd)
    assert dedupe.agg(F.sum("copies")).first()[0] == docs
    for df in (store.append_partial_records(spark, odd), store.apply_store_changes(spark, odd)):
        assert df.count() == df.select("_id").distinct().count()
    latest = [r.position for r in store.latest_predictions(spark, odd).collect()]
    assert sorted(latest) == list(range(1, min(100, docs) + 1))


def test_models_need_valid_rows(spark, odd):
    with pytest.raises(ValueError, match="no valid labelled flows"):
        training.train_flow_classifier(spark, odd)
