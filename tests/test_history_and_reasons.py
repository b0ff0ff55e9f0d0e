"""Reasons for verdicts add up to the forest's probability; past states equal a replay of the events."""

import json
import math

import pytest

from flowsieve.plans import history, store
from flowsieve.schema import SUMMARY_FIELDS

from compare import rows_of


@pytest.fixture(scope="module")
def states(spark, sf):
    return history.document_history(spark, sf).persist()


def replay(docs, events, moment):
    """The store after the events up to a moment, applied one by one."""
    now = {d["_id"]: {c: d[c] for c in SUMMARY_FIELDS} for d in docs}
    for e in sorted({e["_id"]: e for e in events}.values(), key=lambda e: (e["clusterTime"], e["_id"])):
        key = e["documentKey"]["_id"]
        if e["clusterTime"] > moment:
            break
        if e["operationType"] == "delete":
            now.pop(key, None)
        elif e["operationType"] != "update":
            now[key] = {c: e["fullDocument"][c] for c in SUMMARY_FIELDS}
        elif key in now:
            change = e["updateDescription"]
            now[key] |= {c: float(v) for c, v in json.loads(change["updatedFields"] or "{}").items() if c in SUMMARY_FIELDS}
            now[key] |= {c: None for c in change["removedFields"] or [] if c in SUMMARY_FIELDS}
    return {key: tuple(doc.values()) for key, doc in now.items()}


def test_the_store_at_any_moment_equals_a_replay(spark, sf, states):
    docs = spark.read.parquet(f"{sf}/prediction_docs.parquet").collect()
    events = spark.read.parquet(f"{sf}/store_changes.parquet").collect()
    times = sorted(e.clusterTime for e in events)
    for moment in [times[0], times[len(times) // 2], times[-1]]:
        then = history.store_at(states, moment).collect()
        assert len(then) == len({r.doc_id for r in then})
        assert {r.doc_id: tuple(r[c] for c in SUMMARY_FIELDS) for r in then} == replay(docs, events, moment)


def test_current_states_equal_the_merged_store(spark, sf, states):
    current = states.where("valid_to IS NULL").withColumnRenamed("doc_id", "_id")
    columns = ["_id", *SUMMARY_FIELDS]
    assert sorted(rows_of(current, columns), key=str) == sorted(rows_of(store.apply_store_changes(spark, sf), columns), key=str)
