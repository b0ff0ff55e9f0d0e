"""CSV export jobs against a plain-Python reading of the same lines, plus odd files built here."""

import json
import math

import pytest

from flowsieve.functions.names import unique_clean_names
from flowsieve.plans import csv_exports as jobs
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES
from flowsieve.sources import csv_exports as cx

from csv_reference import files, label_position, to_number


@pytest.fixture(scope="module")
def reference(spark, sf):
    rows = spark.read.parquet(f"{sf}/flow_csv_lines.parquet").select("file_name", "line_no", "text").collect()
    return files([(r.file_name, r.line_no, r.text) for r in rows])


def _same_number(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_read_flow_csv_matches_reference(spark, sf, reference):
    got = {(r.file_name, r.line_no, r.position): (r.header, r.cell)
           for r in jobs.read_flow_csv(spark, sf).collect()}
    want = {}
    for f, (header, data) in reference.items():
        for n, _, cells in data:
            if len(cells) == len(header):
                for i, c in enumerate(cells):
                    want[(f, n, i)] = (header[i], c if c != "" else None)
    assert got == want


def test_ragged_lines_are_quarantined(spark, sf, reference):
    got = {(r.file_name, r.line_no): (r.expected, r.found, r.text)
           for r in jobs.quarantine_ragged_csv_rows(spark, sf).collect()}
    want = {(f, n): (len(h), len(c), t) for f, (h, d) in reference.items() for n, t, c in d if len(c) != len(h)}
    assert got == want and want


def test_drop_label_column(spark, sf, reference):
    got = {r.file_name: (r.label_position, r.label_header, r.kept_columns)
           for r in jobs.drop_label_column(spark, sf).collect()}
    want = {}
    for f, (h, _) in reference.items():
        p = label_position(h)
        want[f] = (p, h[p] if p is not None else None, len(h) - (1 if p is not None else 0))
    assert got == want


def test_coerce_numeric_cells(spark, sf, reference):
    got = {(r.file_name, r.line_no, r.position): (r.number, r.text)
           for r in jobs.coerce_numeric_cells(spark, sf).collect()}
    count = 0
    for f, (h, d) in reference.items():
        p = label_position(h)
        for n, _, cells in d:
            if len(cells) != len(h):
                continue
            for i, c in enumerate(cells):
                if i == p:
                    assert (f, n, i) not in got
                    continue
                num, text = got[(f, n, i)]
                want = to_number(c)
                assert _same_number(num, want), (f, n, i, c)
                assert text == (None if want is not None else c)
                count += 1
    assert count == len(got)


def test_normalize_feature_names(spark, sf, reference):
    got = {(r.file_name, r.position): (r.raw_name, r.clean_name)
           for r in jobs.normalize_feature_names(spark, sf).collect()}
    want = {(f, i): (raw, clean) for f, (h, _) in reference.items()
            for i, (raw, clean) in enumerate(zip(h, unique_clean_names(h)))}
    assert got == want


def test_require_features(spark, sf, reference):
    got = {r.file_name: (list(r.missing), r.ok) for r in jobs.require_features(spark, sf).collect()}
    for f, (h, _) in reference.items():
        names = set(unique_clean_names(h))
        missing = [x for x in FEATURES if x not in names]
        assert got[f] == (missing, not missing)


def test_publish_flow_files_payloads(spark, sf, reference):
    got = {(r.file_name, r.line_no): json.loads(r.payload) for r in jobs.publish_flow_files(spark, sf).collect()}
    want_keys = set()
    for f, (h, d) in reference.items():
        p = label_position(h)
        for n, _, cells in d:
            if len(cells) != len(h):
                continue
            want_keys.add((f, n))
            obj = got[(f, n)]
            names = [x for i, x in enumerate(h) if i != p]
            if len(set(names)) == len(names):
                assert list(obj) == names
            for i, (name, cell) in enumerate(zip(h, cells)):
                if i == p or names.count(name) > 1:
                    continue
                num = to_number(cell)
                assert _same_number(obj[name], num) if num is not None else obj[name] == cell
    assert set(got) == want_keys


def test_score_flow_files_scores_valid_lines(spark, sf, reference):
    got = {(r.file_name, r.line_no) for r in jobs.score_flow_files(spark, sf).collect()}
    want = set()
    for f, (h, d) in reference.items():
        clean = unique_clean_names(h)
        if any(x not in clean for x in FEATURES):
            continue
        pos = [clean.index(x) for x in FEATURES]
        for n, _, cells in d:
            if len(cells) != len(h):
                continue
            vals = [to_number(cells[i]) for i in pos]
            if all(v is not None and math.isfinite(v) for v in vals):
                want.add((f, n))
    assert got == want


def test_train_from_csv_exports_accuracy(spark, sf):
    rows = jobs.train_from_csv_exports(spark, sf).collect()
    known = [r for r in rows if r.Label in ("BENIGN", "FLOOD", "SCAN")]
    assert known and sum(r.Label == r.predicted_label for r in known) >= 0.9 * len(known)
    assert all(r.line_no % 5 == 0 for r in rows)


def _lines(spark, files_):
    rows = [(i, f, n + 1, t) for i, (f, lines) in enumerate(files_.items()) for n, t in enumerate(lines)]
    rows = [(k * 100 + j, f, n, t) for k, (j, f, n, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")


def test_odd_files(spark):
    header = ",".join(RAW_FEATURE_NAMES)
    dup = ",".join(RAW_FEATURE_NAMES).replace(" Fwd Header Length.1", " Fwd Header Length")
    row = ",".join(["1"] * 78)
    lines = _lines(spark, {
        "bom.csv": ["﻿" + header + ",LABEL \r", row + ",BENIGN\r", "", row + ',"Scan, slow"\r'],
        "dup.csv": [dup + ", Label,label", row + ",FLOOD,x", row + ",FLOOD"],
        "nolabel.csv": [header + ",Label2", row + ",2"],
    })
    heads = {r.file_name: r for r in cx.headers(lines).collect()}
    assert heads["bom.csv"].header[0] == " Destination Port" and heads["bom.csv"].label_position == 78
    assert heads["dup.csv"].label_position == 78 and heads["nolabel.csv"].label_position is None
    assert "Fwd_Header_Length_1" in heads["dup.csv"].clean_header
    wf = {(r.file_name, r.line_no): list(r.cells) for r in cx.well_formed_lines(lines).collect()}
    assert wf[("bom.csv", 4)][-1] == "Scan, slow" and ("bom.csv", 3) not in wf
    assert ("dup.csv", 3) not in wf and ("dup.csv", 2) in wf
    ragged = {(r.file_name, r.line_no): (r.expected, r.found) for r in cx.ragged_lines(lines).collect()}
    assert ragged == {("dup.csv", 3): (80, 79)}
