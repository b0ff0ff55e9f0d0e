"""The corpus jobs users run, one function per job taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import (
    credentials,
    decontamination,
    language_id,
    lexical_search,
    near_duplicates,
    ngram_model,
    packing,
    personal_data,
    repeated_text,
    url_filters,
    warc,
)
from flowsieve.session import new_run_dir, table


def rank_file() -> str:
    """The tokenizer's ranks, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(doc_id: str, folds: int) -> Column:
    """A fold, 0 to ``folds - 1``, that depends on the document's id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def hexadecimal(fingerprint: str) -> Column:
    """A fingerprint column as 16 digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0")).alias(fingerprint)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and of how many."""
    found = decontamination.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints chain together within three bits."""
    found = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", hexadecimal("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in documents, with those that one source alone holds."""
    found = credentials.find_secrets(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        F.col("all").alias("spans"), "n_live", "n_copied")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, cards, phone numbers and identifiers that their contexts give away."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"),
                        F.col("all").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), rank_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    samples = language_id.sample_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is under a model of nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    found = ngram_model.score_documents(docs, _fold("doc_id", 10) != 0)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice or more."""
    found = repeated_text.remove_repeated_strings(table(spark, data_dir, "documents"))
    return found.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, and read every record back.

    What kind of record a page has is read from the record's own header. A payload whose
    digest is not the header's stops the job.
    """
    folder, pages = new_run_dir(spark, "web_archive"), table(spark, data_dir, "pages")
    warc.write_archive(pages, folder)
    payloads = warc.read_payloads(spark, folder).select(
        "key", F.octet_length("payload").cast("long").alias("payload_bytes"), warc.base32_sha1("payload").alias("found"))
    records = warc.read_headers(spark, folder).select("key", "header").join(payloads, "key")
    digest = warc.header_field("WARC-Payload-Digest")
    page = lambda field: warc.header_field(field).cast(pages.schema["page_id"].dataType)
    return records.select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes",
        F.when(digest == F.col("found"), digest).otherwise(F.raise_error(F.concat(F.lit("wrong digest in "), "header"))).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


# Hosts and paths whose pages are known to be wanted or not.
PAGE_RULES = [
    url_filters.UrlRule("allow", "com", "/"),
    url_filters.UrlRule("block", "example.com", "/en/"),
    url_filters.UrlRule("allow", "www.example.com", "/en/"),
    url_filters.UrlRule("block", "net", "/es/"),
    url_filters.UrlRule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their URL: by written rules, else by what these have in common."""
    judged = url_filters.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item, word by word."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
