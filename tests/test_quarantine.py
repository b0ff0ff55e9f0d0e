"""Rescored quarantine against a plain-Python reading of every quarantined payload."""

import json
import math
import re
from flowsieve.plans import quarantine
from flowsieve.schema import FEATURES, RAW_FEATURE_NAMES, clean_name

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def bad_features(payload):
    """The features that a lenient reader still can't get from a payload."""
    try:
        pairs = json.loads((payload or "").removeprefix("\ufeff"), object_pairs_hook=lambda p: ("object", p))
    except ValueError:
        pairs = None
    if not isinstance(pairs, tuple):
        return FEATURES
    found = {}
    for key, v in pairs[1]:
        if isinstance(v, str):
            v = float(v) if NUMBER.fullmatch(v.strip()) else None
        found[clean_name(key.removeprefix("\ufeff"))] = v
    good = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
    return [c for c in FEATURES if not good(found.get(c))]


def test_misspelt_payloads(spark, tmp_path):
    """Payloads made up for the test: every feature is 1, but for what each case changes."""
    whole = {raw: 1.0 for raw in RAW_FEATURE_NAMES}
    text = json.dumps(whole)
    first, last = RAW_FEATURE_NAMES[0], RAW_FEATURE_NAMES[-1]
    payloads = [text, "\ufeff" + text, json.dumps({"\ufeff" + clean_name(k): " 2.5e1 " for k in whole}), json.dumps(whole | {first: "x", last: True}),
                text[:-1] + f', "{clean_name(first)}": null}}', text[:-1], "[1]", "", None, json.dumps(whole | {first: {"a": 1}, last: "1e999"}),
                text[:-1] + ', "Destination_Port": NaN}', json.dumps({k.lower(): v for k, v in whole.items()})]
    rows = spark.createDataFrame(list(enumerate(payloads)), "id int, payload string")
    found = {r.id: r.bad_features for r in quarantine.read_leniently(rows, str(tmp_path / "run")).collect()}
    assert found == {i: bad_features(p) for i, p in enumerate(payloads)}
    assert sorted(i for i, bad in found.items() if not bad) == [0, 1, 2]
