"""Whole jobs over a folder of tables: each applies one operator with its production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.collocations import collocations
from emporia.llm.lines import remove_repeated_lines
from emporia.llm.merkle import folded, merkle_proofs, proof_digest, record_digest
from emporia.llm.mixing import mix_sources
from emporia.llm.packing import pack_documents
from emporia.llm.pivots import near_duplicate_vectors
from emporia.llm.quality import quality_scores
from emporia.llm.repeats import removal_digest, remove_repeats
from emporia.llm.simhash import simhash_groups
from emporia.llm.templates import main_texts
from emporia.llm.topk import top_matches
from emporia.llm.toxicity import toxicity_scores
from emporia.llm.warc import read_archives, write_archives
from emporia.sources.lake import workspace_root
from emporia.sources.raw import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by its id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold).alias("held_out")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    labels = read_table(spark, base_dir, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity_scores(read_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", _held_out(3, 1), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    labels = read_table(spark, base_dir, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(read_table(spark, base_dir, "documents").select("doc_id", "text"), labels)
    return scores.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    return removal_digest(remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of all documents in random order, with small sources lifted."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every vector with a cosine of 0.95 or more to another."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def top_embedding_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches by integer inner product of every fiftieth vector."""
    return top_matches(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_texts(read_table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every web page to archives in the shared folder and read them back."""
    folder = f"{workspace_root(spark)}/archives_{uuid.uuid4().hex[:12]}"
    records = read_archives(write_archives(read_table(spark, base_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of every document stand in an earlier one, and a digest of the rest."""
    docs = remove_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof of every document, tried on copies of which every second one has lost its line feeds."""
    docs = read_table(spark, base_dir, "documents")
    altered = F.when(_held_out(2, 0), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", record_digest(*fields, "text").alias("leaf"), record_digest(*fields, altered).alias("altered"))
    proofs = merkle_proofs(leaves).withColumn("folded_root", folded("altered"))
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root", verified)


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return collocations(read_table(spark, base_dir, "documents"))
