"""Second chances for messages that the scorer set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numeric import to_number
from flowsieve.ml import pipeline as pl
from flowsieve.plans.messages import checked_messages
from flowsieve.plans.payload_fields import feature_name
from flowsieve.schema import FEATURES, MESSAGE_KEY, PREDICTION
from flowsieve.session import is_finite, materialize, new_run_dir, table
from flowsieve.sources.messages import read_messages
from flowsieve.streaming import scoring as sc
from flowsieve.streaming.sinks import append_new, offset_cell


def read_leniently(quarantined: DataFrame, folder: str) -> DataFrame:
    """Read the payloads again, by clean names and with numbers in strings; adds ``bad_features``.

    A byte-order mark before the payload or a key is ignored. The last key that names a feature
    counts, whatever it holds. ``folder`` is a new one for the payloads' fields.
    """
    text = F.try_validate_utf8(F.regexp_replace("payload", "^\ufeff", ""))
    fields = F.map_entries(F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}))
    # The fields are written first, or each payload would be parsed once for every feature.
    parsed = materialize(quarantined.withColumn("fields", F.reverse(fields)), f"{folder}/fields")
    named = parsed.withColumn("names", F.transform("fields", lambda f: feature_name(f["key"])))
    value = lambda c: to_number(F.get("fields", F.array_position("names", F.lit(c)).cast("int") - 1)["value"])
    numbers = materialize(named.select(*quarantined.drop(*FEATURES).columns, *(value(c).alias(c) for c in FEATURES)), f"{folder}/numbers")
    bad = F.array_compact(F.array(*(F.when(~is_finite(F.col(c)), c) for c in FEATURES)))
    return numbers.withColumn("bad_features", bad)


def rescore_quarantined_messages(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Repair quarantined messages that are only misspelt, score them, and say what keeps the rest out.

    Repaired messages go to the prediction store of the ``run`` folder, the rest to its
    quarantine. Given the folder of an earlier run, or the scorer's own, no message is stored
    twice. Without labelled flows to train on, nothing is scored or stored.
    """
    run = run or new_run_dir(spark, "rescore_quarantined_messages")
    folder = new_run_dir(spark, "quarantined_messages")
    quarantined = checked_messages(read_messages(spark, data_dir), f"{folder}/checked_messages").where("NOT valid")
    read = read_leniently(quarantined.select(*sc.ORDER_KEY, "payload"), folder)
    repaired, rest = read.where(F.size("bad_features") == 0), read.where(F.size("bad_features") > 0)

    sinks = sc.ScoringSinks(run)
    append_new(rest.select(*sc.ORDER_KEY, F.size("bad_features").alias("bad_features"), "payload"), sinks.quarantine, MESSAGE_KEY, offset_cell())
    if pl.training_rows(table(spark, data_dir, "labelled_flows")).isEmpty():
        scored = repaired.withColumn(PREDICTION, F.lit(None).cast("double"))
    else:
        model, _ = pl.trained_model(spark, data_dir)
        scored = materialize(pl.score(repaired, model), f"{folder}/scored")
        append_new(scored.select(*sc.ORDER_KEY, *FEATURES, PREDICTION).withColumn("_id", sc.message_id()), sinks.store, MESSAGE_KEY, offset_cell())
    return scored.select(*MESSAGE_KEY, F.lit(True).alias("repaired"), "bad_features", PREDICTION).unionByName(
        rest.select(*MESSAGE_KEY, F.lit(False).alias("repaired"), "bad_features", F.lit(None).cast("double").alias(PREDICTION)))
