"""Text-preparation jobs over a folder of tables: each takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart.llm import clusters, exact, filter_audit, mixing, near, pieces, quality, shards, suffixes, tokenfile
from craftmart.sources import tables

SHARDS = 8
CLUSTERS, VECTOR_SIZE = 8, 64


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces under merge-dropout, and whether they decode to its text."""
    return pieces.encode_pieces(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts."""
    return exact.duplicate_groups(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, and list the documents as the files hold them."""
    files = tokenfile.write_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tables.new_run_location(spark, "tokens"))
    return tokenfile.read_documents(files)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels to learn from: a fifth, by a checksum of the id, is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))


def held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from its text, by a model of the labels that are not held out."""
    docs = documents(spark, folder)
    scored = quality.score(docs, quality.train(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         F.when(F.col("score") >= quality.ACCEPT, 1).otherwise(0).alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies."""
    return near.near_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in an order that keeps its sources at their target weights throughout."""
    return mixing.mix(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to one of eight shards, and list them as written, with their shard among nine."""
    written = shards.write_shards(documents(spark, folder), "doc_id", [1.0] * SHARDS, tables.new_run_location(spark, "shards"))
    text = F.coalesce("record.text", F.lit("")).cast("binary")
    return written.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shards.rendezvous(F.col("record.doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with the checksum of its centroid."""
    found = clusters.cluster(spark.read.parquet(f"{folder}/embeddings.parquet"), CLUSTERS, VECTOR_SIZE)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes, in every order of the filters, for each source."""
    return filter_audit.audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes that repeat elsewhere, and the checksum of what is left without them."""
    return suffixes.cut_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
