"""The flow topic: messages in the broker's record layout, read in batch or as a stream.

With the Kafka connector on the classpath the topic is read with ``format("kafka")``;
otherwise an exported copy of the topic in Parquet (same columns) stands in for it.
Everything after the source is the same code for both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.schema import FEATURES, MESSAGE_KEY, MESSAGE_SCHEMA, RAW_FEATURE_NAMES, raw_flow_schema
from flowsieve.session import spread, table

# Most messages of a live topic in one micro-batch, so that a first start works its way
# through the topic instead of taking all of it at once.
MAX_BATCH_MESSAGES = "5000000"


# The parser's column for payloads that it can't read in full.
_REJECTED = "rejected"
# A key whose value is a string that names no number.
_TEXT_VALUE = r'("(?:[^"\\]|\\.)*+"\s*:\s*)"(?!(?:NaN|[+-]?(?:INF|Infinity))")(?:[^"\\]|\\.)*+"'


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported topic as a batch table, spread over the cluster for parsing."""
    return spread(table(spark, data_dir, "flow_messages"))


def stream_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """The topic as a streaming DataFrame, from its earliest offset on a first start.

    ``fmt="kafka"`` subscribes to a topic (``source`` is the topic name; broker and
    other options pass through). ``fmt="parquet"`` follows an exported copy of the topic.
    Batch size limits (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``) pass through.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("maxOffsetsPerTrigger", MAX_BATCH_MESSAGES)
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**opts).load(source)


def kafka_starting_offsets(resume: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON for resuming a Kafka source at given offsets per partition."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in resume:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)


def decode(messages: DataFrame) -> DataFrame:
    """Keep the message position and time; decode key (sensor) and value (JSON text)."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("sensor"),
        F.col("value").cast("string").alias("json_str"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position: exact repeats of a log segment count once."""
    return messages.dropDuplicates(MESSAGE_KEY)


def parse_flows(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each payload against the 78 raw names and expose them under clean names.

    Keys must match a raw name exactly; numbers, and NaN or infinities bare or quoted,
    give doubles; missing keys, nulls and other strings give null; the last of a
    repeated key wins; a null, empty or non-object payload gives all nulls.
    """
    keep_cols = ["topic", "partition", "offset", "timestamp"] if keep is None else keep
    schema = raw_flow_schema().add(_REJECTED, "string")
    parse = lambda text: F.from_json(text, schema, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _REJECTED})
    parsed = decoded.select(*keep_cols, parse(F.col("json_str")).alias("f"))
    # The parser skips a string where it expects a number, and an earlier value of the key would
    # stay. It reports such payloads, so only these are searched for strings and parsed again.
    again = parse(F.regexp_replace(F.col("f")[_REJECTED], _TEXT_VALUE, "$1null"))
    parsed = parsed.select(*keep_cols, F.when(F.col("f")[_REJECTED].isNotNull(), again).otherwise(F.col("f")).alias("f"))
    return parsed.select(
        *keep_cols,
        *[F.col("f").getField(raw).alias(clean) for raw, clean in zip(RAW_FEATURE_NAMES, FEATURES)],
    )


def to_records(messages: DataFrame, topic: str) -> DataFrame:
    """Keyless topic records from ``file_name, line_no, payload`` rows; the origin of each
    record travels in its headers."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.array(
            F.struct(F.lit("file_name").alias("key"), F.col("file_name").cast("binary").alias("value")),
            F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
        ).alias("headers"),
    )


def publish_messages(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Send one keyless message per row. ``fmt="kafka"`` writes to the broker named in
    ``options``; otherwise the records are appended to a Parquet copy of the topic."""
    records = to_records(messages, topic)
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).option("topic", topic).save()
    else:
        records.write.mode("append").parquet(target)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Messages written by :func:`publish_messages`, with their origin decoded."""
    recs = spark.read.parquet(target)
    header = lambda k: F.filter("headers", lambda h: h["key"] == k)[0]["value"].cast("string")
    return recs.select(
        header("file_name").alias("file_name"),
        header("line_no").cast("int").alias("line_no"),
        F.col("value").cast("string").alias("payload"),
    )
