"""Training jobs: reference SQL for the statistics, laws for the fitted forest."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from flowsieve.ml import pipeline as pl
from flowsieve.plans import training
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES

from compare import assert_same

TRAIN = training.TRAINING_ROWS_SQL


def test_fit_label_index(spark, sf, duck):
    assert_same(training.fit_label_index(spark, sf), duck, training.FIT_LABEL_INDEX_SQL)


def test_class_weights(spark, sf, duck):
    df = training.class_weights(spark, sf)
    assert_same(df, duck, training.CLASS_WEIGHTS_SQL)
    n = duck.execute(TRAIN + "SELECT count(*) FROM t").fetchone()[0]
    assert abs(df.agg(F.sum(F.col("rows") * F.col("weight"))).first()[0] - n) < 1e-6


def test_feature_std_devs(spark, sf, duck):
    assert_same(training.feature_std_devs(spark, sf), duck, training.FEATURE_STD_DEVS_SQL)


def test_apply_label_index_and_weights(spark, sf):
    index = {r.label: r.label_index for r in training.fit_label_index(spark, sf).collect()}
    k = float(len(index))
    applied = training.apply_label_index(spark, sf).collect()
    assert len(applied) == len({r.flow_uid for r in applied})
    for r in applied:
        assert r.label_index == index.get(r.Label, k)
    weights = {r.label: r.weight for r in training.class_weights(spark, sf).collect()}
    for r in training.weighted_training_rows(spark, sf).collect():
        assert r.label_index == index[r.Label] and r.weight == pytest.approx(weights[r.Label])


def test_forest_laws(spark, sf):
    held = training.train_flow_classifier(spark, sf).collect()
    labels = {r.label for r in training.fit_label_index(spark, sf).collect()}
    known = [r for r in held if r.Label in ("BENIGN", "FLOOD", "SCAN")]
    assert known and sum(r.Label == r.predicted_label for r in known) >= 0.9 * len(known)
    assert all(r.predicted_label in labels for r in held)
    probs = training.forest_class_probabilities(spark, sf).collect()
    assert len(probs) == len(held)
    for r in probs:
        assert len(r.probability) == len(labels) + 1 and r.probability[-1] == 0.0
        assert abs(sum(r.probability) - 1) < 1e-9 and all(0 <= p <= 1 for p in r.probability)
        assert r.prediction == max(range(len(r.probability)), key=lambda i: r.probability[i])


def test_importances_and_stages(spark, sf, duck):
    imp = training.feature_importances(spark, sf).collect()
    assert [r.feature for r in imp] == FEATURES
    assert all(r.importance >= 0 for r in imp) and abs(sum(r.importance for r in imp) - 1) < 1e-9
    consts = duck.execute(TRAIN + "SELECT " + ", ".join(f"min({c}) = max({c})" for c in FEATURES) + " FROM t").fetchone()
    assert all(r.importance == 0 for r, const in zip(imp, consts) if const)
    stages = [(r.stage, r.kind, r.output) for r in training.model_stages(spark, sf).collect()]
    assert stages == [(0, "label_indexer", "label_index"), (1, "assembler", "raw_features"),
                      (2, "scaler", "features"), (3, "random_forest", "prediction")]
    model, _ = pl.trained_model(spark, sf)
    forest = model.stages[3]
    assert forest.getNumTrees == 100 and forest.getOrDefault("maxDepth") == 5
    assert model.stages[0].getHandleInvalid() == "keep" and model.stages[2].getWithMean() is False


def test_save_reload_and_scores(spark, sf):
    rows = training.save_and_reload_model(spark, sf).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)
    scored = training.score_labelled_flows(spark, sf).collect()
    assert {r.flow_uid for r in scored} == {r.flow_uid for r in rows}
    verdicts = training.named_verdicts(spark, sf).collect()
    assert all((r.verdict == "Safe") == (r.predicted_label == "BENIGN") for r in verdicts)


def test_metrics_agree_with_confusion(spark, sf):
    conf = training.holdout_confusion(spark, sf).collect()
    metrics = {r.label: r for r in training.per_class_metrics(spark, sf).collect()}
    for label, m in metrics.items():
        support = sum(r.rows for r in conf if r.label == label)
        tp = sum(r.rows for r in conf if r.label == label and r.predicted_label == label)
        predicted = sum(r.rows for r in conf if r.predicted_label == label)
        assert m.support == support and m.recall == pytest.approx(tp / support)
        assert m.precision == (pytest.approx(tp / predicted) if predicted else None)


def test_quantiles_within_rank_error(spark, sf, duck):
    got = {(r.feature, r.q): r.value for r in training.approx_feature_quantiles(spark, sf).collect()}
    assert len(got) == 78 * 31
    for c in FEATURES[:20]:
        values = sorted(v[0] for v in duck.execute(TRAIN + f"SELECT {c} FROM t").fetchall())
        n = len(values)
        for q in range(1, 32):
            v = got[(c, q)]
            below, upto = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n / 32
            # With ties a value covers a range of ranks; one of them must be close enough.
            nearest = min(max(target, below), upto)
            assert v in values and abs(nearest - target) <= 0.01 * n + 1, (c, q)


def test_vectors_and_scaling(spark, sf):
    vecs = {r.flow_uid: r.features for r in training.assemble_feature_vectors(spark, sf).collect()}
    flows = {r.flow_uid: r for r in pl.valid_flows(spark.read.parquet(f"{sf}/labelled_flows.parquet")).collect()}
    assert set(vecs) == set(flows)
    std = [r.std for r in training.feature_std_devs(spark, sf).collect()]
    for r in training.scale_features(spark, sf).collect():
        for i, c in enumerate(FEATURES):
            x = flows[r.flow_uid][c]
            assert vecs[r.flow_uid][i] == x
            want = 0.0 if std[i] == 0 else x / std[i]
            assert r.scaled[i] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_encode_round_trip(spark, sf):
    import json
    flows = {r.flow_uid: r for r in spark.read.parquet(f"{sf}/labelled_flows.parquet").collect()}
    for r in training.encode_flow_messages(spark, sf).collect():
        obj = json.loads(r.payload)
        assert list(obj) == RAW_FEATURE_NAMES
        for raw, c in zip(RAW_FEATURE_NAMES, FEATURES):
            a, b = obj[raw], flows[r.flow_uid][c]
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_no_training_rows_is_a_clear_error(spark):
    # Made-up flows for the test: every one has a missing feature.
    cols = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in FEATURES)
    df = spark.sql(f"SELECT id AS flow_uid, 'BENIGN' AS Label, {cols} FROM range(3)")
    with pytest.raises(ValueError, match="no valid labelled flows"):
        pl.fit(pl.training_rows(df))
