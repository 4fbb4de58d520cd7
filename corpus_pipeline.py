"""From raw documents to training tokens: five stages, each over all that the one before kept.

``python corpus_pipeline.py FOLDER OUTPUT`` reads documents, labels and
benchmark from FOLDER and writes the tokens to OUTPUT.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardrisk.llm import byte_bpe, decontaminate, line_dedup, minhash_forest, quality_trees
from cardrisk.llm.scratch import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = quality_trees.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_trees.keep_good(docs, trees)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them have."""
    index = line_dedup.LineIndex(Scratch(spark, "pipeline_lines"))
    index.add(docs)
    return line_dedup.drop_frequent_lines(docs, index).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash_forest.drop_near_duplicates(docs, Scratch(spark, "pipeline_near_duplicates"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), Scratch(spark, "pipeline_benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the tokens of each document as little-endian 32-bit numbers."""
    coded = byte_bpe.encode_documents(docs.select("doc_id", "text"))
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_quality),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again by the next."""
    docs, scratch = spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "pipeline")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    from cardrisk.session import build_session

    run(build_session(app="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
