"""Clean the documents of a corpus and encode them for training.

Each stage takes the documents that the one before kept. All but the last
return the columns of documents; the last adds each text's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import bpe, decontamination, line_dedup, linking, ngram_join, quality_rules


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts that mostly fail."""
    return quality_rules.keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark table from the texts."""
    return decontamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; the struct column tokens holds their ids and what these decode to."""
    return bpe.encode(docs)[0]


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = linking.written(stage(spark, docs, folder), "pipeline")
    return docs
