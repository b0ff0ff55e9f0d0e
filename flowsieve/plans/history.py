"""The prediction store's past: every state that a document was in, and the store at any moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.plans.store import distinct_events, read_changes, read_store, update_values
from flowsieve.schema import SUMMARY_FIELDS
from flowsieve.session import materialize, new_run_dir


def document_states(store: DataFrame, changes: DataFrame) -> DataFrame:
    """(doc_id, valid_from, valid_to, summary fields): one row for each state of each document.

    A state is valid from its event's time on (null: since before all events) until the next
    event of its document (null: still). Events apply by time, then id, each once. Updates of
    absent documents do nothing. Documents that no event names are not sorted or moved.
    """
    store = store.select(F.col("_id").alias("doc_id"), *SUMMARY_FIELDS)
    events = distinct_events(changes).select("*", F.col("documentKey._id").alias("doc_id"))
    named = events.select("doc_id").distinct()
    whole = F.col("operationType") != "update"
    exists = F.col("operationType") != "delete"
    steps = events.select(
        "doc_id", F.col("clusterTime").alias("time"), F.col("_id").alias("event"), whole.alias("whole"), F.when(whole, exists).alias("exists"),
        *[F.when(whole, F.struct(F.lit(True).alias("t"), F.when(exists, F.col(f"fullDocument.{c}")).alias("v"))).otherwise(change).alias(c)
          for c, change in zip(SUMMARY_FIELDS, update_values(F.col("updateDescription.updatedFields"), F.col("updateDescription.removedFields")))])
    exported = store.join(named, "doc_id", "left_semi").select(
        "doc_id", F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("string").alias("event"), F.lit(True).alias("whole"), F.lit(True).alias("exists"),
        *[F.struct(F.lit(True).alias("t"), F.col(c).alias("v")).alias(c) for c in SUMMARY_FIELDS])
    in_order = Window.partitionBy("doc_id").orderBy(F.asc_nulls_first("time"), F.asc_nulls_first("event"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Whether the document exists is decided by its last whole event, each field by the last event that set it.
    states = exported.unionByName(steps).select(
        "doc_id", F.col("time").alias("valid_from"), F.lead("time").over(in_order).alias("valid_to"), F.last("exists", ignorenulls=True).over(so_far).alias("exists"),
        *[F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in SUMMARY_FIELDS])
    lasting = F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    untouched = store.join(named, "doc_id", "left_anti").withColumns({c: F.lit(None).cast("timestamp") for c in ("valid_from", "valid_to")})
    return states.where(F.col("exists") & lasting).drop("exists").unionByName(untouched)


def store_at(states: DataFrame, moment: datetime) -> DataFrame:
    """The documents that the store held at a moment, as they were then."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return states.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).drop("valid_from", "valid_to")


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every past state of the stored predictions in a table of its own."""
    states = document_states(read_store(spark, data_dir), read_changes(spark, data_dir))
    return materialize(states, f"{new_run_dir(spark, 'document_history')}/states").select("doc_id", "valid_from", "valid_to", *SUMMARY_FIELDS)
