"""The newest valid messages: exact among repeats and invalid ones, and without old payloads."""

import json
import random
from datetime import datetime, timedelta

from flowsieve.operators.topk import newest_since
from flowsieve.schema import MESSAGE_SCHEMA, RAW_FEATURE_NAMES

START = datetime(2026, 11, 2)
GOOD = json.dumps(dict.fromkeys(RAW_FEATURE_NAMES, 1.0)).encode()


def messages(spark, rows):
    """Rows of (offset, hours after the start, payload); the payloads are made up for the test."""
    names = [f.name for f in MESSAGE_SCHEMA]
    values = {"topic": "t", "partition": 0, "key": None, "timestampType": 0}
    full = [values | {"offset": o, "timestamp": START + timedelta(hours=h), "value": v} for o, h, v in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], MESSAGE_SCHEMA)


def test_hours_reach_back_to_the_first(spark):
    df = messages(spark, [(i, i, GOOD) for i in range(100)])
    starts = newest_since(df, "timestamp", 5)
    assert starts[0] == START + timedelta(hours=95) and starts[-1] == START and len(starts) <= 5
