"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written before
the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.llm.mixing import mix_sources
from urbansense.llm.near_duplicates import near_duplicates
from urbansense.llm.packing import pack_documents
from urbansense.llm.repetition import repetition_rules
from urbansense.llm.secrets import mask_secrets
from urbansense.llm.storage import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    kept = repetition_rules(docs.withColumn("whole", F.struct("*")), "whole").where("kept")
    return kept.select("whole.*")


def row_key() -> Column:
    """16 bytes of id and text hash, in the order of ids: rows that share only one of them, or lack an id, stay apart."""
    eight_bytes = lambda number: F.unhex(F.lpad(F.hex(number), 16, "0"))
    return F.concat(F.coalesce(eight_bytes(F.col("doc_id")), F.lit(b"\xff")), eight_bytes(F.xxhash64("text")))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more; repeated rows stay once."""
    kept = near_duplicates(docs.select(row_key().alias("key"), "text"), "key").where("kept").select("key").distinct()
    keyed = docs.select(F.struct("*").alias("document"), row_key().alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in all texts."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources have their weights; a document that is taken twice is in two rows."""
    copies = mix_sources(docs.select(row_key().alias("key"), "text", "source"), "key").groupBy("key").agg(F.max("copies").alias("copies"))
    taken = docs.select(F.struct("*").alias("document"), row_key().alias("key")).join(copies.where("copies > 0"), "key")
    repeated = taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return repeated.select("document.*")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``, each written to a new shared folder."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
