"""Alarm thresholds against plain counts, and models that are promoted and go back."""

import pytest

from flowsieve.ml import pipeline as pl
from flowsieve.plans import label_checks, training
from flowsieve.schema import LABEL


def test_choose_alarm_threshold(spark, sf):
    model, _ = pl.trained_model(spark, sf)
    attacks = [i for i, label in enumerate(pl.labels_of(model)) if label.strip().upper() != "BENIGN"]
    truth = {r.flow_uid: r[LABEL].strip().upper() == "BENIGN" for r in training.train_flow_classifier(spark, sf).collect()}
    held = [(truth[r.flow_uid], sum(r.probability[i] for i in attacks)) for r in training.forest_class_probabilities(spark, sf).collect()]
    rows = sorted(training.choose_alarm_threshold(spark, sf).collect())
    assert [r.percent for r in rows] == list(range(101))
    for r in rows:
        raised = [benign for benign, p in held if p >= r.percent / 100]
        assert (r.false_alarms, r.caught) == (sum(raised), len(raised) - sum(raised))
        assert (r.benign_flows, r.attack_flows) == (sum(truth.values()), len(truth) - sum(truth.values()))
    quiet = [r.percent for r in rows if r.false_alarms <= 0.01 * r.benign_flows]
    assert [r.percent for r in rows if r.chosen] == quiet[:1]


def test_a_single_day_changes_nothing(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/labelled_flows.parquet").where("captured_at < '2026-11-03'").write.parquet(str(tmp_path / "labelled_flows.parquet"))
    assert label_checks.promote_retrained_model(spark, str(tmp_path), str(tmp_path / "service")).collect() == []
    assert not (tmp_path / "service").exists()
