"""From raw documents to packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the last
returns the packed pieces. Every stage's result is written before the next one reads it, so
a lost executor costs no more than the stage at hand. Documents are judged row by row, so ids
may repeat or be missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import decontamination, language_id, near_duplicates, packing, personal_data
from flowsieve.llm.jobs import rank_file
from flowsieve.session import materialize, new_run_dir, table


def _keyed(spark: SparkSession, docs: DataFrame, stage: str) -> tuple[DataFrame, str]:
    """``docs`` with a key that tells every row from all others, and the key's name.

    It stays the same however often they are read.

    It is the row's place in its Parquet file. Documents that do not come straight from
    Parquet files are written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    # Behind any further step, such as a join, several rows could have the same place.
    key = personal_data.unused_name("_row_key", docs)
    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return docs.withColumn(key, place), key
        except AnalysisException:  # not from Parquet files
            pass
    return materialize(docs, new_run_dir(spark, stage)).withColumn(key, place), key


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame, key: str, stage: str) -> DataFrame:
    """The rows of ``docs`` whose keys are not among ``rejected``, without the key.

    The keys are written first, so that Spark knows their size when it chooses the join.
    """
    return docs.join(materialize(rejected.select(key), new_run_dir(spark, stage)), key, "left_anti").select(docs.columns).drop(key)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no letter and so no language.

    Without a labelled document to learn from, every language is unknown; then only the
    letters count.
    """
    samples = language_id.sample_languages(docs)
    if not samples:
        return docs.where(language_id.has_letter(F.col("text")))
    docs, key = _keyed(spark, docs, "language_input")
    found = language_id.identify_languages(docs, samples, key)
    return _without(spark, docs, found.where(F.col("lang_pred") == language_id.UNKNOWN), key, "unknown_languages")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the smallest id, if any has one."""
    docs, key = _keyed(spark, docs, "duplicates_input")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id"), F.col(key))
    found = near_duplicates.near_duplicate_groups(docs.select(order.alias("place"), "text"), "place")
    return _without(spark, docs, found.where("place != component_id").select(f"place.{key}"), key, "duplicates")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words from benchmark items."""
    docs, key = _keyed(spark, docs, "decontamination_input")
    found = decontamination.benchmark_overlap(docs, table(spark, data_dir, "benchmark"), key)
    return _without(spark, docs, found.where(decontamination.is_contaminated()), key, "contaminated")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays.

    ``n_chars``, where the documents have it, is their new length.
    """
    docs, key = _keyed(spark, docs, "personal_data_input")
    masked = personal_data.mask_spans(docs, personal_data.find_personal_data(docs, key), key).drop(key)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs, folder = table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
