"""Label drift, attack episodes and the dashboard over scored messages."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from flowsieve.functions.jsonenc import json_string
from flowsieve.functions.numeric import to_number
from flowsieve.plans import csv_exports, store, training
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES


def test_label_drift(spark, sf, duck):
    rows = training.flow_label_drift(spark, sf).collect()
    finite = " AND ".join(f"isfinite({c})" for c in FEATURES)
    flows = duck.sql("SELECT DISTINCT ON (flow_uid) flow_uid, captured_at::DATE, Label FROM labelled_flows WHERE Label IS NOT NULL").fetchall()
    trained = Counter(r[0] for r in duck.sql(
        f"SELECT Label FROM (SELECT DISTINCT ON (flow_uid) * FROM labelled_flows) WHERE Label IS NOT NULL AND flow_uid % 5 <> 0 AND {finite}").fetchall())
    days = defaultdict(Counter)
    for _, day, label in flows:
        days[day][label] += 1
    labels = set(trained) | {label for _, _, label in flows}
    assert {(r.day, r.label) for r in rows} == {(d, l) for d in days for l in labels} and len(rows) == len(days) * len(labels)
    for r in rows:
        share = lambda l: days[r.day][l] / days[r.day].total()
        assert (r.flows, r.share) == (days[r.day][r.label], pytest.approx(share(r.label)))
        assert r.training_share == pytest.approx(trained[r.label] / trained.total())
        assert r.day_drift == pytest.approx(sum(abs(share(l) - trained[l] / trained.total()) for l in labels) / 2)


def test_drift_without_training_rows(spark, data_root):
    rows = training.flow_label_drift(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(r.training_share is None and r.day_drift is None for r in rows)


def episodes(docs):
    """Episodes of (id, port, prediction, other content) rows, one by one."""
    first = {}
    for i, port, prediction, content in docs:
        key = (str(port), str(prediction), content)
        if prediction != 0 and all(c in "0123456789abcdefABCDEF" for c in i[:8]):
            first[key] = min(first.get(key, i), i)
    ports = defaultdict(list)
    for (port, _, _), i in first.items():
        ports[port].append(int(i[:8], 16))
    for port, times in ports.items():
        times.sort()
        run = [times[0]]
        for t in times[1:]:
            if t - run[-1] > 1800:
                yield port, run[0], run[-1], len(run)
                run = []
            run.append(t)
        yield port, run[0], run[-1], len(run)


def found(df):
    seconds = lambda t: int(t.astimezone(timezone.utc).timestamp()) if t.tzinfo else int(t.timestamp())
    return sorted((str(r.port), seconds(r.started_at), seconds(r.ended_at), r.flows) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_attack_episodes(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(os.path.join(folder, "prediction_docs.parquet")).collect()
    rows = [(r["_id"], r.Destination_Port, r.prediction, str([r[c] for c in FEATURES])) for r in docs]
    assert found(store.attack_episodes(spark, folder)) == sorted(episodes(rows))


def test_a_pause_of_exactly_half_an_hour(spark, tmp_path):
    at = int(datetime(2026, 11, 2, tzinfo=timezone.utc).timestamp())
    rows = [(f"{at + s:08x}{'0' * 16}", *([80.0] + [float(s)] * 77), p) for s, p in [(0, 1.0), (1800, math.nan), (3601, None), (3602, 0.0)]]
    schema = ", ".join(["_id string", *(f"{c} double" for c in [*FEATURES, "prediction"])])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "prediction_docs.parquet"))
    assert found(store.attack_episodes(spark, str(tmp_path))) == [("80.0", at, at + 1800, 2), ("80.0", at + 3601, at + 3601, 1)]


def test_missing_inputs_stop_a_strict_check(spark, tmp_path):
    whole, short = ",".join(RAW_FEATURE_NAMES), ",".join(RAW_FEATURE_NAMES[1:])
    rows = [(1, "whole.csv", 1, whole), (2, "short.csv", 1, short)]
    for folder, lines in (("both", rows), ("whole", rows[:1])):
        spark.createDataFrame(lines, "line_id long, file_name string, line_no int, text string").write.parquet(str(tmp_path / folder / "flow_csv_lines.parquet"))
    assert {r.file_name: r.ok for r in csv_exports.require_features(spark, str(tmp_path / "both")).collect()} == {"whole.csv": True, "short.csv": False}
    with pytest.raises(ValueError, match="lack Destination_Port; .* listed in") as error:
        csv_exports.require_features(spark, str(tmp_path / "both"), strict=True)
    assert [r.file_name for r in spark.read.parquet(str(error.value).rpartition(" ")[2]).collect()] == ["short.csv"]
    assert csv_exports.require_features(spark, str(tmp_path / "whole"), strict=True).count() == 1


def test_cells_with_line_separators_and_tabs(spark):
    texts = ["a\u0085b", "a b", 'q"\\', "", "]"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")

    assert [json.loads(r[0]) for r in df.select(json_string(df.c)).collect()] == texts
    numbers = spark.createDataFrame([("\t2.5\t",), (" 1e3\r",), ("x",)], "c string")
    assert [r[0] for r in numbers.select(to_number(numbers.c)).collect()] == [2.5, 1000.0, None]
