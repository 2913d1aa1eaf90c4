"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the last one kept and returns those that
it keeps, with the same columns; the last one returns the packed pieces.
Between stages the documents are written as Parquet, so a later failure costs
no earlier work.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS_AND_BENCHMARK
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.decontamination import without_benchmark
from audiencekit.llm.line_dedup import without_repeated_lines
from audiencekit.llm.near_duplicates import keep_first_of_groups
from audiencekit.llm.packing import pack, token_pieces
from audiencekit.llm.quality_rules import keep_good
from audiencekit.llm.tables import table
from audiencekit.llm.tokenizing import tokenizer_content
from audiencekit.sinks.writers import run_location


def quality_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs)


def line_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and drop documents of which nothing is left."""
    cut = without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("text IS NULL OR text rlike r'\\S'").select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first_of_groups(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, table(spark, root, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_content("byte_bpe_50k.json"), 2048), 2048)


STAGES = [
    ("quality_rules", quality_stage),
    ("line_dedup", line_stage),
    ("near_duplicates", near_duplicate_stage),
    ("decontamination", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    docs, folder = table(spark, root, "documents"), run_location(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_id").count().describe().show()
