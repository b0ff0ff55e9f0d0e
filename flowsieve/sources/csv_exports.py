"""Flow CSV exports held as a table of physical lines.

Each export file is its rows of ``(line_id, file_name, line_no, text)``; line 1 is the
header. This module splits lines into cells with double-quote quoting, attaches each
file's header to its data lines and flags ragged lines. Everything runs as column
expressions; one join attaches the headers (one row per file) without moving the lines, unless
there are very many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.names import clean_name_col, unique_names_col
from flowsieve.schema import FEATURES
from flowsieve.session import spread, table, work_root

# Headers of this many files (some 6 KB each) are sent to every task. Those of more files are
# joined by a shuffle, where Spark splits the lines of a file that is much larger than others.
MAX_SENT_HEADERS = 10_000

# A cell and the comma before it. Quotes count only at the start of a cell: up to the closing
# one, commas belong to the cell, and what follows it is plain text.
_CELL = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_CELL = r'\A"((?:[^"]++|"")*+)"?([^,]*+)\z'


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported lines, spread over the cluster for splitting and coercion."""
    return spread(table(spark, data_dir, "flow_csv_lines"))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as a table of lines: ``line_id, file_name, line_no, text``.

    Files may have different headers. A large file is read in several splits; a line's number
    is its place in its split plus the lines of the splits before, so no file is gathered in
    one task.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("text"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("line_id").alias("first"), F.count("*").alias("n")).select(
        "file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_name", "split"]).select(
        "line_id", "file_name", (F.col("line_id") + F.col("shift")).cast("int").alias("line_no"), "text")


def _strip_line(text: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(text, r"\r\z", "")


def _unquote(cell: Column) -> Column:
    """A quoted cell without its quotes, doubled ones inside becoming one; others as they are."""
    inside = F.regexp_replace(F.regexp_extract(cell, _QUOTED_CELL, 1), '""', '"')
    return F.when(cell.startswith('"'), F.concat(inside, F.regexp_extract(cell, _QUOTED_CELL, 2))).otherwise(cell)


def cells_of(text: Column) -> Column:
    """Split a CSV line into its cells, honouring double-quote quoting.

    Lines without a quote take the plain single-character split; only lines with one pay for
    the quote-aware pattern. A quote inside an unquoted cell is text, and an unclosed quoted
    cell reaches to the end of the line.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CELL), F.lit(1)), _unquote)
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, header`` (raw names, verbatim), ``n_header``,
    ``clean_header`` (unique clean names) and the label column's position."""
    h = (
        lines.where(F.col("line_no") == 1)
        .select(
            "file_name",
            F.regexp_replace(_strip_line(F.col("text")), r"^\uFEFF", "").alias("htext"),
        )
        .select("file_name", cells_of(F.col("htext")).alias("header"))
    )
    label_pos = F.array_position(
        F.transform("header", lambda n: F.lower(F.trim(n))), F.lit("label")
    )
    resolved = h.select(
        "file_name",
        "header",
        F.size("header").alias("n_header"),
        unique_names_col(F.transform("header", clean_name_col)).alias("clean_header"),
        F.when(label_pos > 0, (label_pos - 1).cast("int")).alias("label_position"),
    )
    # Headers are one row per file, but cleaning them is costly: materialize them once
    # (a reliable checkpoint in the shared folder) so later filters and lookups read the
    # result instead of re-deriving it per data line.
    work_root(lines.sparkSession)
    resolved = resolved.checkpoint(eager=True)
    return resolved.withColumn(
        # 1-based position of each model input in this file's cleaned header; 0 if absent.
        "feature_pos",
        F.array(*[F.array_position("clean_header", F.lit(f)).cast("int") for f in FEATURES]),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines (line 2 on), carriage return dropped, split into cells."""
    t = _strip_line(F.col("text"))
    return (
        lines.where(F.col("line_no") > 1)
        .select("line_id", "file_name", "line_no", t.alias("text"))
        .where(F.col("text") != "")
        .select("line_id", "file_name", "line_no", "text", cells_of(F.col("text")).alias("cells"))
        .withColumn("n_cells", F.size("cells"))
    )


def lines_with_headers(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their file's header, with a ``well_formed`` flag.

    ``heads`` is the result of :func:`headers` when the caller already has it.
    """
    h = headers(lines) if heads is None else heads
    if h.count() <= MAX_SENT_HEADERS:
        h = F.broadcast(h)
    return data_lines(lines).join(h, "file_name").withColumn(
        "well_formed", F.col("n_cells") == F.col("n_header")
    )


def well_formed_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    return lines_with_headers(lines, heads).where("well_formed").drop("well_formed")


def ragged_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines whose cell count differs from their header's, with where they came from."""
    return lines_with_headers(lines, heads).where(~F.col("well_formed")).select(
        "file_name",
        "line_no",
        F.col("n_header").alias("expected"),
        F.col("n_cells").alias("found"),
        "text",
    )


def cells_long(lines: DataFrame) -> DataFrame:
    """One row per cell of each well-formed data line: position, header name, cell text."""
    wf = well_formed_lines(lines)
    return wf.select(
        "file_name",
        "line_no",
        "label_position",
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c"))).alias(
            "position", "hc"
        ),
    ).select(
        "file_name",
        "line_no",
        F.col("position").cast("int").alias("position"),
        F.col("hc.h").alias("header"),
        F.col("hc.c").alias("cell"),
        "label_position",
    )
