"""Scoring delay, feature drift, model aging and suspicious labels."""

import os
from collections import defaultdict

import numpy as np
import pytest
from compare import assert_same

from flowsieve.plans import label_checks, monitoring


def test_scoring_delay(spark, sf, duck):
    found = monitoring.scoring_delay(spark, sf)
    assert_same(found, duck, monitoring.SCORING_DELAY_SQL, [c for c in found.columns if c != "p95_delay"])
    assert all((r.p95_delay is None) == (r.stored == 0) and (r.stored == 0 or r.p95_delay <= r.max_delay) for r in found.collect())


def test_model_aging(spark, sf):
    rows = label_checks.model_aging(spark, sf).collect()
    assert rows and all(r.correct <= r.tested_flows and (r.training_flows or not r.correct) for r in rows)
    common = [r for r in rows if r.label in ("BENIGN", "FLOOD", "SCAN")]
    assert sum(r.correct for r in common) >= 0.9 * sum(r.tested_flows for r in common)


def test_suspicious_labels(spark, sf):
    rows = label_checks.find_mislabelled_flows(spark, sf).collect()
    assert len(rows) == len({r.flow_uid for r in rows}) and {r.fold for r in rows} == set(range(5))
    per_fold = defaultdict(int)
    for r in rows:
        assert r.suspect == (r.label != r.predicted_label) and r.predicted_label
        per_fold[r.fold] += 1
    assert max(per_fold.values()) < 2 * min(per_fold.values())
    common = [r for r in rows if r.label in ("BENIGN", "FLOOD", "SCAN")]
    assert sum(not r.suspect for r in common) >= 0.9 * len(common)


def test_tables_without_valid_labelled_flows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert label_checks.model_aging(spark, odd).count() == label_checks.find_mislabelled_flows(spark, odd).count() == 0
    assert all(r.distance is None and r.training_flows == 0 for r in monitoring.feature_drift(spark, odd).collect())
    assert all(r.stored + r.waiting == r.messages for r in monitoring.scoring_delay(spark, odd).collect())
