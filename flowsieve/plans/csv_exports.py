"""Jobs over flow CSV exports: reading, quarantining ragged lines, label handling,
numeric coercion, name cleaning, replay onto the topic, batch scoring and training.

Each export is a set of physical lines (``flow_csv_lines``); line 1 of a file is its
header. Lines are split and matched to their header inside the scan's tasks, so a very
large file is processed by many tasks like any other input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.jsonenc import json_number, json_string
from flowsieve.functions.numeric import coerce_cell, to_number
from flowsieve.ml import pipeline as pl
from flowsieve.schema import FEATURES, LABEL, PREDICTION
from flowsieve.session import materialize, new_run_dir
from flowsieve.sources import csv_exports as cx
from flowsieve.sources.messages import publish_messages, read_published


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.read_csv_lines(spark, data_dir)


def read_flow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every well-formed data line, as text, with its verbatim header name."""
    cells = cx.cells_long(_lines(spark, data_dir))
    return cells.select(
        "file_name", "line_no", "position", "header",
        F.when(F.col("cell") != "", F.col("cell")).alias("cell"),
    )


def quarantine_ragged_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write data lines whose cell count differs from their header's to a quarantine table."""
    path = os.path.join(new_run_dir(spark, "quarantine_ragged_csv_rows"), "ragged_lines")
    cx.ragged_lines(_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def drop_label_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the label column the producer drops: the first header named 'label'
    once trimmed and lower-cased (``Label2`` never matches)."""
    h = cx.headers(_lines(spark, data_dir))
    return h.select(
        "file_name",
        "label_position",
        F.when(F.col("label_position").isNotNull(),
               F.element_at("header", F.col("label_position") + 1)).alias("label_header"),
        (F.col("n_header") - F.when(F.col("label_position").isNotNull(), 1).otherwise(0))
        .cast("int").alias("kept_columns"),
    )


def coerce_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-label cell as a number when it reads as one, else its original text."""
    cells = cx.cells_long(_lines(spark, data_dir))
    kept = cells.where(F.col("label_position").isNull() | (F.col("position") != F.col("label_position")))
    return kept.select(
        "file_name", "line_no", "position", coerce_cell(F.col("cell")).alias("v")
    ).select("file_name", "line_no", "position", "v.number", "v.text")


def normalize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header name with its clean, unique column name, per file and position."""
    h = cx.headers(_lines(spark, data_dir))
    return h.select(
        "file_name",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("clean_header").alias("clean")))
        .alias("position", "n"),
    ).select(
        "file_name", F.col("position").cast("int"),
        F.col("n.raw").alias("raw_name"), F.col("n.clean").alias("clean_name"),
    )


def _missing_features(clean_header: Column) -> Column:
    """Model inputs absent from a cleaned header, in feature order."""
    wanted = F.array(*[F.lit(f) for f in FEATURES])
    return F.array_except(wanted, clean_header)


def feature_coverage(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Per file, the model inputs its cleaned header lacks (case-sensitive, in order)."""
    h = cx.headers(lines) if heads is None else heads
    return h.select("file_name", _missing_features(F.col("clean_header")).alias("missing")).select(
        "file_name", "missing", (F.size("missing") == 0).alias("ok")
    )


def check_feature_coverage(coverage: DataFrame) -> DataFrame:
    """Stop with an error naming the missing model inputs; pass through if there are none.

    The files that lack any are listed in a table that the error names.
    """
    missing = coverage.select(F.explode("missing").alias("name")).distinct()
    names = sorted(r.name for r in missing.collect())  # 78 at most
    if names:
        path = os.path.join(new_run_dir(coverage.sparkSession, "require_features"), "incomplete_files")
        coverage.where(~F.col("ok")).write.parquet(path)
        raise ValueError(f"some exports cannot be scored, as they lack {', '.join(names)}; add these columns to the files listed in {path}")
    return coverage


def require_features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Report, per file, whether its header supplies all 78 model inputs.

    With ``strict`` the job stops with an error if any file lacks one.
    """
    coverage = feature_coverage(_lines(spark, data_dir))
    return check_feature_coverage(coverage) if strict else coverage


def _without_position(arr: Column, position: Column) -> Column:
    """``arr`` without its element at 0-based ``position`` (unchanged when null)."""
    return F.when(position.isNull(), arr).otherwise(
        F.concat(F.slice(arr, 1, position), F.slice(arr, position + 2, F.size(arr) - position - 1))
    )


def _payload(header: Column, cells: Column, label_position: Column) -> Column:
    """The producer's JSON object for one line, label column removed.

    A cell that reads as a number is written as one; any other cell stays a string.
    """
    pairs = _without_position(F.arrays_zip(header.alias("k"), cells.alias("c")), label_position)

    def encode(p):
        num = to_number(p["c"])
        value = F.when(num.isNotNull(), json_number(num)).otherwise(json_string(p["c"]))
        return F.concat(json_string(p["k"]), F.lit(":"), value)

    return F.concat(F.lit("{"), F.array_join(F.transform(pairs, encode), ","), F.lit("}"))


def publish_flow_files(spark: SparkSession, data_dir: str, topic: str = "netflow-features",
                       target: str | None = None) -> DataFrame:
    """Replay CSV exports onto the topic: one keyless JSON message per well-formed line.

    Ragged lines go to a quarantine table with their file and line number. Messages
    carry their origin in headers, so the returned rows are read back from the topic.
    """
    run = new_run_dir(spark, "publish_flow_files")
    lines = cx.lines_with_headers(_lines(spark, data_dir))
    lines.where(~F.col("well_formed")).select(
        "file_name", "line_no", F.col("n_header").alias("expected"), F.col("n_cells").alias("found"), "text"
    ).write.parquet(os.path.join(run, "quarantine"))
    messages = lines.where("well_formed").select(
        "file_name", "line_no",
        _payload(F.col("header"), F.col("cells"), F.col("label_position")).alias("payload"),
    )
    dest = target or os.path.join(run, "topic")
    publish_messages(messages, dest, topic)
    return read_published(spark, dest)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _feature_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Well-formed lines of files that supply every model input, with the 78 features as
    doubles and the label cell when the file has one.

    Every cell is coerced once, in one array expression; feature positions were resolved
    once per file on the header side, so picking the 78 features is plain indexing.
    Lines are flagged ``valid`` when all 78 are finite.
    """
    wf = cx.well_formed_lines(lines, heads).where(~F.array_contains("feature_pos", 0))
    label = F.when(
        F.col("label_position").isNotNull(), F.element_at("cells", F.col("label_position") + 1)
    )
    coerced = wf.select(
        "file_name", "line_no", "feature_pos",
        F.when(label != "", label).alias(LABEL),
        F.col("label_position").isNotNull().alias("labelled"),
        F.transform("cells", to_number).alias("nums"),
    )
    picked = coerced.select(
        "file_name", "line_no", LABEL, "labelled",
        *[F.element_at("nums", F.col("feature_pos")[i]).alias(f) for i, f in enumerate(FEATURES)],
    )
    return picked.withColumn("valid", F.forall(F.array(*FEATURES), _finite))


def score_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every well-formed, valid data line of the CSV exports with the trained model.

    Files lacking model inputs are rejected with the missing columns named; ragged lines
    and invalid flows are quarantined. Repeated lines are scored each time.
    """
    run = new_run_dir(spark, "score_flow_files")
    lines = _lines(spark, data_dir)
    model, _ = pl.trained_model(spark, data_dir)
    heads = cx.headers(lines)
    feature_coverage(lines, heads).where(~F.col("ok")).write.parquet(os.path.join(run, "rejected_files"))
    cx.ragged_lines(lines, heads).write.parquet(os.path.join(run, "ragged_lines"))
    # Lines are parsed once; the valid=false part of this table is the quarantine.
    flows = materialize(_feature_lines(lines, heads).drop(LABEL, "labelled"), os.path.join(run, "flows"), "valid")
    scored = pl.score(flows.where("valid").drop("valid"), model)
    return scored.select("file_name", "line_no", PREDICTION)


def csv_training_rows(lines: DataFrame, path: str) -> DataFrame:
    """Well-formed lines of labelled files that can train: a label and 78 finite features.

    Lines are parsed once into a table at ``path``, which training then reads repeatedly.
    """
    parsed = materialize(_feature_lines(lines), path, "valid")
    return parsed.where(
        F.col("labelled") & F.col(LABEL).isNotNull() & F.col("valid")
    ).drop("labelled", "valid")


def train_from_csv_exports(spark: SparkSession, data_dir: str,
                           params: pl.ForestParams = pl.ForestParams()) -> DataFrame:
    """Train the classifier straight from labelled CSV exports and score held-out lines.

    Lines with ``line_no % 5 == 0`` are held out; repeated lines count each time. The
    fitted model is saved beside the run.
    """
    run = new_run_dir(spark, "train_from_csv_exports")
    rows = csv_training_rows(_lines(spark, data_dir), os.path.join(run, "lines"))
    train = rows.where(F.col("line_no") % pl.HOLDOUT_MODULUS != 0)
    held = rows.where(F.col("line_no") % pl.HOLDOUT_MODULUS == 0)
    model = pl.fit(train, params=params)
    pl.save(model, os.path.join(run, "model"))
    scored = pl.score(held, model)
    return scored.select(
        "file_name", "line_no", LABEL, PREDICTION,
        pl.label_at(model, F.col(PREDICTION)).alias("predicted_label"),
    )
