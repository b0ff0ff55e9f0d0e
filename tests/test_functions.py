"""Column functions on small rows built here, including odd ones."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.functions.jsonenc import encode_pairs, encode_struct, json_number, json_string
from flowsieve.functions.names import normalize_names, unique_clean_names, unique_names_col
from flowsieve.functions.numeric import coerce_cell, to_number
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES, clean_name
from flowsieve.sources.csv_exports import cells_of

from csv_reference import split_line


def test_raw_and_clean_names():
    assert len(RAW_FEATURE_NAMES) == 78 and len(set(FEATURES)) == 78
    assert clean_name(" Flow Packets/s") == "Flow_Packets_s"
    assert clean_name(" Fwd Header Length.1") == "Fwd_Header_Length_1"
    assert FEATURES[0] == "Destination_Port" and FEATURES[-1] == "Idle_Min"


def test_unique_names_resolve_collisions_by_position():
    assert unique_clean_names(["a b", "a/b", "a.b"]) == ["a_b", "a_b_1", "a_b_2"]
    assert unique_clean_names(["a b", "a_b"]) == ["a_b", "a_b_1"]
    assert unique_clean_names(["a b", "a/b", "a_b_1"]) == ["a_b", "a_b_1", "a_b_1_1"]
    assert unique_clean_names([" Fwd Header Length", " Fwd Header Length"]) == [
        "Fwd_Header_Length", "Fwd_Header_Length_1"]
    assert unique_clean_names(["A b", "a_B"]) == ["A_b", "a_B_1"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["a b", "a_b", "A/B", "a.b", "a_b_1", " x", "x", "X ", "a b_1"]),
                min_size=1, max_size=8))
def test_unique_names_column_matches_python_rule(spark, names):
    df = spark.createDataFrame([(names,)], "h array<string>")
    from flowsieve.functions.names import clean_name_col
    got = df.select(unique_names_col(F.transform("h", clean_name_col)).alias("u")).first()["u"]
    assert got == unique_clean_names(names)
    assert len({n.lower() for n in got}) == len(got)


def test_normalize_names_renames_by_position(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "`a b` double, `a/b` double, `x.y` double")
    assert normalize_names(df).columns == ["a_b", "a_b_1", "x_y"]


def test_numeric_coercion_cases(spark):
    cells = ["1", " 2.5 ", "1e3", "", "x", None, "Infinity", "inf", "-inf", "NaN", "nan",
             "1_000", "1d", "0x1p3", "+5", ".5", "5.", "-INFINITY"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r["c"]: r["n"] for r in df.select("c", to_number(F.col("c")).alias("n")).collect()}
    assert got["1"] == 1.0 and got[" 2.5 "] == 2.5 and got["1e3"] == 1000.0
    assert got[""] is None and got["x"] is None and got[None] is None
    assert got["Infinity"] == math.inf and got["inf"] == math.inf and got["-inf"] == -math.inf
    assert got["-INFINITY"] == -math.inf
    assert math.isnan(got["NaN"]) and math.isnan(got["nan"])
    assert got["1_000"] is None and got["1d"] is None and got["0x1p3"] is None
    assert got["+5"] == 5.0 and got[".5"] == 0.5 and got["5."] == 5.0
    kept = df.select("c", coerce_cell(F.col("c")).alias("v")).where(F.col("c") == "x").first()
    assert kept["v"]["number"] is None and kept["v"]["text"] == "x"


def test_json_encoding_writes_bare_non_finite_values(spark):
    df = spark.createDataFrame([(float("nan"), float("inf"), None, 80.0, -1e-300)],
                               "a double, b double, c double, d double, e double")
    js = df.select(encode_struct([(" a/b", F.col("a")), ("b", F.col("b")), ("c", F.col("c")),
                                  ("d", F.col("d")), ("e", F.col("e"))]).alias("j")).first()["j"]
    assert '"NaN"' not in js and ":NaN" in js and ":Infinity" in js
    parsed = json.loads(js)
    assert math.isnan(parsed[" a/b"]) and parsed["b"] == math.inf and parsed["c"] is None
    assert parsed["d"] == 80.0 and parsed["e"] == -1e-300
    pairs = df.select(encode_pairs(F.array(F.lit('k"1'), F.lit("k2")),
                                   F.array(json_number(F.col("a")), json_string(F.lit('v,"x"'))))).first()[0]
    obj = json.loads(pairs)
    assert math.isnan(obj['k"1']) and obj["k2"] == 'v,"x"'


def test_csv_cells_honour_quotes(spark):
    lines = ['a,b,', 'x,"y, z",w', '"q""uote",2', '1,2,3', 'a"b,c"d', '"open, to the end', '"a"b"c,d', '"",x', ',"', '"""",y', ',,"z"', '"a,""b"",c"']
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r[0] for r in df.select(cells_of(F.col("t"))).collect()]
    assert got[:5] == [["a", "b", ""], ["x", "y, z", "w"], ['q"uote', "2"], ["1", "2", "3"], ['a"b', 'c"d']]
    assert got == [split_line(t) for t in lines]
