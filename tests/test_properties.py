"""Properties: encoding then parsing returns the input; the validity split keeps every row once."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.functions.jsonenc import encode_struct
from flowsieve.operators.validity import split_valid
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES, raw_flow_schema

values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(values, min_size=78, max_size=78), min_size=1, max_size=5))
def test_encode_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} double" for c in FEATURES))
    encoded = df.select(encode_struct([(raw, F.col(c)) for raw, c in zip(RAW_FEATURE_NAMES, FEATURES)]).alias("j"))
    parsed = encoded.select(F.from_json("j", raw_flow_schema()).alias("p")).collect()
    for src, out in zip(rows, parsed):
        assert all(_same(a, out["p"][raw]) for a, raw in zip(src, RAW_FEATURE_NAMES))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(values, min_size=78, max_size=78), min_size=1, max_size=6))
def test_validity_split_keeps_every_row_once(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "id long, " + ", ".join(f"{c} double" for c in FEATURES))
    valid, quarantined = split_valid(df)
    v = {r.id for r in valid.collect()}
    q = {r.id: r.bad_features for r in quarantined.collect()}
    assert v.isdisjoint(q) and v | set(q) == set(range(len(rows)))
    for i, r in enumerate(rows):
        bad = sum(1 for x in r if x is None or math.isnan(x) or math.isinf(x))
        assert (i in v) == (bad == 0) and (bad == 0 or q[i] == bad)
