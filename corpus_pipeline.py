"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is all that the stage
before kept and ``sf_dir`` the folder of tables, and returns a DataFrame.
``run`` applies them in order and writes what each returns, so a stage that
fails is repeated from the last written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.mixing import mix_sources
from emporia.llm.packing import pack_documents
from emporia.llm.quality import quality_scores
from emporia.llm.repeats import remove_repeats
from emporia.llm.simhash import keep_one_per_group
from emporia.sources.lake import workspace_root
from emporia.sources.raw import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that resemble those labelled as poor."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_scores(docs, labels).where("score >= 0.3").select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs).select(COLUMNS)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = remove_repeats(docs).where("n_removed < n_words or n_removed = 0")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more; the order is random."""
    return mix_sources(docs).select(COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a Parquet table in the shared folder."""
    folder = f"{workspace_root(spark)}/corpus_pipeline_{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
