"""Cleans a corpus of documents for training: a chain of stages over stored tables.

    python corpus_pipeline.py FOLDER

FOLDER holds the tables documents and benchmark. Each stage reads what the one before it
wrote and passes on the columns of documents; the last adds the token ids.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avlkit.llm import byte_bpe, decontamination, language_id, line_dedup, near_dedup
from avlkit.llm.tables import stored
from avlkit.llm.text import row_key
from avlkit.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language, and sets lang to it; those without a letter go.

    The languages are learned from the documents that have a lang. Without any, there is
    nothing to tell apart, and lang stays null.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language_id.predict(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out the lines that ten or more documents share."""
    return line_dedup.dedupe_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of it if rows are repeated.

    Plain equality on the same two columns lets the join and the removal of repeated rows
    share one shuffle of the texts. A null id counts as 0 there; row_key tells the two apart.
    """
    same = ["_id", "row_key"]
    kept = near_dedup.one_of_each_group(docs).select(F.coalesce("doc_id", F.lit(0)).alias("_id"), "row_key")
    rows = row_key(docs, "doc_id", "text").withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_leaky(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the packed token ids of each text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_texts(docs.select(COLUMNS), ranks)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Takes the documents of a folder through all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).groupBy("lang").agg(F.count("*").alias("documents"), F.sum(F.expr("octet_length(ids) div 4")).alias("tokens")).show()
