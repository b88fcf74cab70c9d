"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists each stage's name and function ``(spark, docs, input_dir)``. A stage
works on all that the one before it kept; all but the last return the columns of
``documents``. ``run`` writes each stage's result and goes on from the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import decontaminate, line_dedup, packing, quality, simhash
from carestar.llm.common import table
from carestar.llm.jobs import tokenizer_file
from carestar.session import job_folder


def quality_rules(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the limits of their language and source."""
    return quality.keep_good(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove lines that five or more documents share from all but the latest of them."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, input_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, token ids included."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = table(spark, input_dir, "documents"), job_folder(spark, input_dir, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, input_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
