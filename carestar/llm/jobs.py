"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``embeddings``.

Each takes ``(spark, input_dir)``, works on the whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (
    decontaminate, harmonic_packing, html_text, line_dedup, manifest, packing, passages, quality, simhash,
    token_counts, url_filter, warc, whitening,
)
from carestar.llm.common import table
from carestar.session import job_folder

#: Capture time written into archives, fixed so that a rerun writes the same records.
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
#: Site rules of the corpus; a rule also covers all subdomains of its host.
SITE_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, input_dir, "documents"))


def archive_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's record."""
    folder = job_folder(spark, input_dir, "page_archives")
    return warc.archive_round_trip(table(spark, input_dir, "pages"), folder, ARCHIVE_DATE)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark."""
    documents, items = table(spark, input_dir, "documents"), table(spark, input_dir, "benchmark")
    return decontaminate.contamination_report(documents, items)


def shared_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines that every document loses because many documents share them."""
    return line_dedup.line_report(table(spark, input_dir, "documents"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.page_texts(table(spark, input_dir, "pages"))


def token_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return token_counts.token_report(table(spark, input_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(table(spark, input_dir, "documents"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by the site rules and its aliases."""
    return url_filter.url_verdicts(table(spark, input_dir, "pages"), SITE_RULES)


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Place of every document's tokens in fixed-length training sequences."""
    return packing.pack_documents(table(spark, input_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents grouped by long passages that they share, word for word or nearly."""
    return passages.passage_groups(table(spark, input_dir, "documents"))


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Leading components of every embedding, scaled to variance 1.

    ``deviation`` is NULL where it exceeds a long.
    """
    found = whitening.whiten(table(spark, input_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def dataset_manifest(spark: SparkSession, input_dir: str, docs: DataFrame | None = None, received: dict[str, str] | None = None) -> DataFrame:
    """Store a Merkle manifest of the documents and check every document against its root.

    ``docs`` may hold the documents together with the values of a copy that was received; see ``manifest.audit``.
    """
    docs = table(spark, input_dir, "documents") if docs is None else docs
    folder = job_folder(spark, input_dir, "dataset_manifest")
    return manifest.audit(docs, folder, "doc_id", "lang", ["doc_id", "source", "lang", "n_chars", "text"], received)


def harmonic_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences filled by length class."""
    packed = harmonic_packing.pack_documents(table(spark, input_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.drop("ids")
