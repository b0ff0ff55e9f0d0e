"""Jobs over the prediction store and its change events: the read API's projections and
verdicts, the dashboard's latest rows, de-duplication of replayed batches, partial-record
appends and merging change events into a new store version.

The store is an append-only collection of documents: ``_id`` (24 hex digits whose first
eight are the insert second, so larger ids are newer), the 78 clean features and
``prediction``. Partial documents hold only the summary fields.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.jsonenc import encode_struct
from flowsieve.functions.verdict import SAFE, verdict_by_index
from flowsieve.operators.topk import latest, with_position
from flowsieve.schema import FEATURES, PREDICTION, SUMMARY_FEATURES, SUMMARY_FIELDS
from flowsieve.session import new_run_dir, table

LATEST_N = 100
OTHER_FEATURES = [f for f in FEATURES if f not in SUMMARY_FEATURES]

# Reference SQL (DuckDB) for the read API's newest-first view, over a view named
# prediction_docs: the newest documents by id with their summary fields and verdict.
LATEST_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id DESC) AS INTEGER) AS position,
       Destination_Port, Flow_Duration, Total_Fwd_Packets, Total_Backward_Packets,
       Fwd_Header_Length, Bwd_Header_Length, Fwd_Packets_s, Bwd_Packets_s, prediction,
       CASE WHEN prediction = 0 THEN 'Safe' ELSE 'Malicious' END AS verdict
FROM (SELECT * FROM prediction_docs ORDER BY _id DESC LIMIT 100)
"""

# Reference SQL (DuckDB) for the summary projection of every stored document.
SUMMARY_PROJECTION_SQL = """
SELECT _id, Destination_Port, Flow_Duration, Total_Fwd_Packets, Total_Backward_Packets,
       Fwd_Header_Length, Bwd_Header_Length, Fwd_Packets_s, Bwd_Packets_s, prediction
FROM prediction_docs
"""

# Reference SQL (DuckDB) for the verdict of every stored prediction.
VERDICT_SQL = """
SELECT _id, prediction,
       CASE WHEN prediction = 0 THEN 'Safe' ELSE 'Malicious' END AS verdict
FROM prediction_docs
"""

# Reference SQL (DuckDB) for the insert events of the change stream, repeats once.
INSERT_EVENTS_SQL = """
SELECT DISTINCT _id AS event_id, clusterTime AS cluster_time, documentKey._id AS doc_id
FROM store_changes WHERE operationType = 'insert'
"""

# Reference SQL (DuckDB) for the documents carried by change events, repeats once.
UNWRAP_CHANGE_DOCUMENTS_SQL = """
SELECT DISTINCT _id AS event_id, operationType AS operation, fullDocument._id AS doc_id,
       fullDocument.Destination_Port AS Destination_Port, fullDocument.Flow_Duration AS Flow_Duration,
       fullDocument.Total_Fwd_Packets AS Total_Fwd_Packets,
       fullDocument.Total_Backward_Packets AS Total_Backward_Packets,
       fullDocument.Fwd_Header_Length AS Fwd_Header_Length,
       fullDocument.Bwd_Header_Length AS Bwd_Header_Length,
       fullDocument.Fwd_Packets_s AS Fwd_Packets_s, fullDocument.Bwd_Packets_s AS Bwd_Packets_s,
       fullDocument.prediction AS prediction
FROM store_changes WHERE fullDocument IS NOT NULL
"""

# Reference SQL (DuckDB) for collapsing replayed copies: group on every feature and the
# prediction, keep the smallest id. The column list follows the schema.
DEDUPE_REPLAYED_PREDICTIONS_SQL = (
    "SELECT min(_id) AS _id, count(*) AS copies, "
    + ", ".join(SUMMARY_FIELDS)
    + " FROM prediction_docs GROUP BY "
    + ", ".join(FEATURES + [PREDICTION])
)

# Reference SQL (DuckDB) for the store with partial records from insert events appended.
APPEND_PARTIAL_RECORDS_SQL = """
WITH ev AS (SELECT DISTINCT ON (_id) * FROM store_changes),
ins AS (SELECT * FROM ev WHERE operationType = 'insert' AND fullDocument IS NOT NULL),
firsts AS (SELECT fullDocument._id AS _id, arg_min(fullDocument, (clusterTime, _id)) AS d
           FROM ins GROUP BY 1),
new AS (SELECT * FROM firsts WHERE _id NOT IN (SELECT _id FROM prediction_docs))
SELECT _id, """ + ", ".join(SUMMARY_FIELDS) + ", " + " AND ".join(
    f"{c} IS NULL" for c in FEATURES if c not in SUMMARY_FEATURES
) + """ AS partial FROM prediction_docs
UNION ALL
SELECT _id, """ + ", ".join(f"d.{c} AS {c}" for c in SUMMARY_FIELDS) + """, TRUE AS partial FROM new
"""


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "prediction_docs")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "store_changes")


def summary_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_id`` and the nine summary fields of every document; only these columns are read."""
    return read_store(spark, data_dir).select("_id", *SUMMARY_FIELDS)


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's summary as the read API returns it: JSON of the fields it has."""
    docs = read_store(spark, data_dir)
    return docs.select(
        "_id",
        encode_struct([(c, F.col(c)) for c in SUMMARY_FIELDS], keep_nulls=False).alias("json"),
    )


def verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction with ``Safe`` (class 0) or ``Malicious`` (anything else)."""
    return read_store(spark, data_dir).select(
        "_id", PREDICTION, verdict_by_index(F.col(PREDICTION)).alias("verdict")
    )


def latest_summaries(docs: DataFrame, n: int = LATEST_N, order_by: tuple[str, ...] = ("_id",)) -> DataFrame:
    """The ``n`` newest documents by ``order_by``, numbered from 1, with summary and verdict.

    Documents without a value in an ordering column are older than all that have one.
    """
    top = latest(docs.select(*order_by, *SUMMARY_FIELDS), list(order_by), n)
    return with_position(top, list(order_by)).select(
        "position", *SUMMARY_FIELDS, verdict_by_index(F.col(PREDICTION)).alias("verdict")
    )


def latest_predictions(spark: SparkSession, data_dir: str, n: int = LATEST_N) -> DataFrame:
    """The dashboard view: the newest stored predictions with their verdicts."""
    return latest_summaries(read_store(spark, data_dir), n)


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of malicious flows to one port without a pause of over 30 minutes.

    A document's time is the second that its ``_id`` begins with; other ids are left out, and
    copies count once, at their smallest id. Flows are summed up by port and second before
    they are put in order, so a port under heavy attack costs no more than its seconds.
    """
    docs = read_store(spark, data_dir).where(F.col("_id").rlike("^[0-9a-fA-F]{8}"))
    malicious = docs.where(verdict_by_index(F.col(PREDICTION)) != SAFE)
    once = malicious.groupBy(*FEATURES, PREDICTION).agg(F.min("_id").alias("_id"))
    seconds = once.groupBy(
        F.col("Destination_Port").alias("port"), F.timestamp_seconds(F.conv(F.left("_id", F.lit(8)), 16, 10).cast("long")).alias("time")
    ).agg(F.count("*").alias("flows"))
    return seconds.groupBy("port", F.session_window("time", "30 minutes")).agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.sum("flows").alias("flows")
    ).select("port", "started_at", "ended_at", "flows")


def dedupe_replayed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse documents a replayed batch stored twice, keeping the smallest ``_id``.

    Copies share all 78 features and the prediction (nulls and NaNs match). Grouping on
    those columns combines map-side, so one very common record costs no more than any
    other. The de-duplicated store is written as a new version.
    """
    docs = read_store(spark, data_dir)
    content = FEATURES + [PREDICTION]
    kept = docs.groupBy(*content).agg(
        F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies")
    )
    path = os.path.join(new_run_dir(spark, "dedupe_replayed_predictions"), "store")
    kept.select("_id", *FEATURES, PREDICTION, "copies").write.parquet(path)
    return spark.read.parquet(path).select("_id", "copies", *SUMMARY_FIELDS)


def distinct_events(changes: DataFrame) -> DataFrame:
    """Change events, each ``_id`` once (a reconnect delivers some events twice)."""
    return changes.dropDuplicates(["_id"])


def insert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert events of the change stream, as the live feed's filter keeps them."""
    ev = distinct_events(read_changes(spark, data_dir))
    return ev.where(F.col("operationType") == "insert").select(
        F.col("_id").alias("event_id"), F.col("clusterTime").alias("cluster_time"),
        F.col("documentKey._id").alias("doc_id"),
    )


def unwrap_change_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document carried by each insert or replace event, as flat columns."""
    ev = distinct_events(read_changes(spark, data_dir)).where(F.col("fullDocument").isNotNull())
    return ev.select(
        F.col("_id").alias("event_id"), F.col("operationType").alias("operation"),
        F.col("fullDocument._id").alias("doc_id"),
        *[F.col(f"fullDocument.{c}").alias(c) for c in SUMMARY_FIELDS],
    )


def partial_records(inserts: DataFrame) -> DataFrame:
    """Store records built from insert events: ``_id``, the nine summary fields and 70
    null features; the earliest event per document (by time, then event id) wins."""
    first = inserts.groupBy(F.col("fullDocument._id").alias("_id")).agg(
        F.min_by("fullDocument", F.struct("clusterTime", "_id")).alias("doc")
    )
    return first.select(
        "_id",
        *[
            (F.col(f"doc.{c}") if c in SUMMARY_FIELDS else F.lit(None).cast("double")).alias(c)
            for c in FEATURES + [PREDICTION]
        ],
    )


def _all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def append_partial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append partial records from insert events to the store and read both back together.

    Existing documents are never rewritten: new records go to their own folder, and a
    record whose ``_id`` is already stored is not added again.
    """
    store = read_store(spark, data_dir)
    inserts = distinct_events(read_changes(spark, data_dir)).where(
        (F.col("operationType") == "insert") & F.col("fullDocument").isNotNull()
    )
    new = partial_records(inserts).join(store.select("_id"), "_id", "left_anti")
    appended = os.path.join(new_run_dir(spark, "append_partial_records"), "appended")
    new.write.parquet(appended)
    combined = store.unionByName(spark.read.parquet(appended).select(store.columns))
    return combined.select("_id", *SUMMARY_FIELDS, _all_null(OTHER_FEATURES).alias("partial"))


def update_values(updated: Column, removed: Column) -> list[Column]:
    """Per summary field: ``struct(touched, value)`` of one update event."""
    fields = F.from_json(updated, "map<string,string>")
    out = []
    for c in SUMMARY_FIELDS:
        set_here = F.coalesce(F.map_contains_key(fields, F.lit(c)), F.lit(False))
        removed_here = F.coalesce(F.array_contains(removed, F.lit(c)), F.lit(False))
        value = F.when(removed_here, F.lit(None).cast("double")).otherwise(
            F.element_at(fields, F.lit(c)).try_cast("double")
        )
        out.append(F.when(set_here | removed_here, F.struct(F.lit(True).alias("t"), value.alias("v"))).alias(c))
    return out


def apply_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change events into the store, giving each document's state after the last event.

    Events apply in ``(clusterTime, _id)`` order. A document's base is its last insert,
    replace or delete (or its exported state); updates after that base change single
    fields. Both steps are per-document aggregations that combine map-side, so a
    document with a very long history is not gathered into one task, and only documents
    named by some event take part in them. The merged store is written as a new table
    version.
    """
    full_store = read_store(spark, data_dir).select("_id", *SUMMARY_FIELDS)
    ev = distinct_events(read_changes(spark, data_dir)).withColumn(
        "ord", F.struct(F.col("clusterTime"), F.col("_id"))
    ).withColumn("doc_id", F.col("documentKey._id"))
    # Only documents named by an event are re-derived; the rest of the store passes
    # through unchanged (an anti-join that broadcasts the touched ids when they are few).
    touched = ev.select(F.col("doc_id").alias("_id")).distinct()
    untouched = full_store.join(touched, "_id", "left_anti")
    store = full_store.join(touched, "_id", "left_semi")
    origin = F.struct(
        F.to_timestamp(F.lit("0001-01-01 00:00:00")).alias("clusterTime"), F.lit("").alias("_id")
    )
    # A document's exported state acts as an insert that precedes every event.
    base_events = store.select(
        F.col("_id").alias("doc_id"), origin.alias("ord"), F.lit(True).alias("present"),
        *[F.col(c) for c in SUMMARY_FIELDS],
    ).unionByName(
        ev.where(F.col("operationType").isin("insert", "replace", "delete")).select(
            "doc_id", "ord", (F.col("operationType") != "delete").alias("present"),
            *[
                F.when(F.col("operationType") != "delete", F.col(f"fullDocument.{c}")).alias(c)
                for c in SUMMARY_FIELDS
            ],
        )
    )
    base = base_events.groupBy("doc_id").agg(
        F.max_by(F.struct("present", *SUMMARY_FIELDS), "ord").alias("b"), F.max("ord").alias("base_ord")
    )
    updates = ev.where(F.col("operationType") == "update").select(
        "doc_id", "ord",
        *update_values(F.col("updateDescription.updatedFields"), F.col("updateDescription.removedFields")),
    )
    after_base = updates.join(base.select("doc_id", "base_ord"), "doc_id").where(F.col("ord") > F.col("base_ord"))
    last_update = after_base.groupBy("doc_id").agg(
        *[F.max_by(F.col(c)["v"], F.when(F.col(c).isNotNull(), F.col("ord"))).alias(f"v_{c}") for c in SUMMARY_FIELDS],
        *[F.max(F.when(F.col(c).isNotNull(), F.col("ord"))).isNotNull().alias(f"t_{c}") for c in SUMMARY_FIELDS],
    )
    merged = base.where(F.col("b.present")).join(last_update, "doc_id", "left").select(
        F.col("doc_id").alias("_id"),
        *[
            F.when(F.coalesce(F.col(f"t_{c}"), F.lit(False)), F.col(f"v_{c}")).otherwise(F.col(f"b.{c}")).alias(c)
            for c in SUMMARY_FIELDS
        ],
    )
    path = os.path.join(new_run_dir(spark, "apply_store_changes"), "store")
    merged.unionByName(untouched).write.parquet(path)
    return spark.read.parquet(path)
