"""Topic jobs against a plain-Python parse of each payload."""

import json
import math

import pytest
from flowsieve.schema import RAW_FEATURE_NAMES
from flowsieve.sources.messages import decode, parse_flows


def python_features(value):
    """The 78 doubles a payload yields by the raw names, or all None."""
    if value is None:
        return [None] * 78
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return [None] * 78
    if not isinstance(obj, dict):
        return [None] * 78
    out = []
    for raw in RAW_FEATURE_NAMES:
        v = obj.get(raw)
        if isinstance(v, bool):
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif v in ("NaN", "Infinity", "-Infinity"):
            out.append(float(v))
        else:
            out.append(None)
    return out


@pytest.fixture(scope="module")
def distinct_messages(spark, sf):
    rows = spark.read.parquet(f"{sf}/flow_messages.parquet").collect()
    return {(r.topic, r.partition, r.offset): r for r in rows}


def _bad(values):
    return sum(1 for v in values if v is None or math.isnan(v) or math.isinf(v))


def test_parse_edge_payloads(spark):
    # Payloads made up for the test: wrong case, quoted specials, repeats, junk.
    first, second = RAW_FEATURE_NAMES[0], RAW_FEATURE_NAMES[1]
    payloads = [
        json.dumps({first: 1, second: 2}), json.dumps({first.strip(): 1}),
        '{"%s": NaN, "%s": -Infinity}' % (first, second), json.dumps({first: "NaN", second: "1.5"}),
        '{"%s": 1, "%s": 5}' % (first, first), '{"%s": 1, "%s" : "junk \\" 2"}' % (first, first), '{"%s": "junk", "%s": 3}' % (first, first),
        '{"a:": "b", "%s": 4, "%s": "Infinity"}' % (first, second), '{"%s": 1, "%s": "7"}' % (first, first),
        '{"%s": 1,' % first, "junk", "[1]", "", None, "null",
    ]
    rows = [(p.encode() if p is not None else None, "t", 0, i) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long") \
        .selectExpr("CAST(NULL AS BINARY) AS key", "value", "topic", "partition", "offset",
                    "CAST(NULL AS TIMESTAMP) AS timestamp")
    parsed = {r.offset: r for r in parse_flows(decode(df)).collect()}
    for i, p in enumerate(payloads):
        want = python_features(p.encode() if p is not None else None)
        got = [parsed[i][c] for c in parsed[i].__fields__[4:]]
        assert [("nan" if (g is not None and math.isnan(g)) else g) for g in got] == \
               [("nan" if (w is not None and math.isnan(w)) else w) for w in want], p
