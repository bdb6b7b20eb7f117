"""Corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.llm.best_fit import pack_whole_documents
from urbansense.llm.context_tree import language_model_scores
from urbansense.llm.mixing import mix_sources
from urbansense.llm.near_duplicates import near_duplicates
from urbansense.llm.nearest_vectors import nearest_vectors
from urbansense.llm.packing import pack_documents
from urbansense.llm.part_codes import encode_parts, fit_codebooks, usable_vectors
from urbansense.llm.periodic_runs import collapse_periodic_runs
from urbansense.llm.quality import quality_scores
from urbansense.llm.repeated_passages import remove_repeated_passages
from urbansense.llm.repetition import repetition_rules
from urbansense.llm.secrets import KINDS, find_secrets
from urbansense.llm.storage import saved, shared_folder
from urbansense.llm.web_archive import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(remainder: int) -> str:
    """SQL for documents set aside for testing: one of five folds by the checksum of their id."""
    return f"crc32(cast(cast(doc_id as string) as binary)) % 5 = {remainder}"


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles agree to 85 % or more."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents for quality by a model of the labelled ones outside the test fold; those from 0.3 count as good."""
    labels = _table(spark, folder, "labels").where(f"not ({_fold(0)})")
    scores = quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.expr(_fold(0)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the credentials that patterns find in each document, and list where all found ones are."""
    found = find_secrets(_table(spark, folder, "documents"))
    order = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], F.array_position(order, x["kind"]), x["end"], x["kind"])))
        return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    by_pattern = F.filter("secrets", lambda x: x["kind"] != "tagged")
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by word frequencies and a context tree of those outside the test fold."""
    return language_model_scores(_table(spark, folder, "documents"), _fold(1))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files to a new shared folder and list the records read back."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(_table(spark, folder, "pages"), archives)
    pages = read_archives(spark, archives)
    return pages.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents at weights of 1, 2 and 3 in turn."""
    return mix_sources(_table(spark, folder, "documents")).withColumn("taken", F.col("size") * F.col("copies"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each document repeats itself, and judge it."""
    return repetition_rules(_table(spark, folder, "documents"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 400 bytes that start twice or more in all documents; report what went, and the rest with its digest.

    A character that is cut in the middle shows as a replacement character in ``text``, not in the digest.
    """
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest of all vectors for every twentieth id."""
    return nearest_vectors(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all vectors to 16 one-byte codes, with the error of each and of all vectors with its label."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"))
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(encode_parts(vectors.select(F.struct("vec_id", "label").alias("row"), "embedding"), codebooks, "row"))
    coded = coded.select("row.*", F.lower(F.hex("code")).alias("code"), "error")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Count the back-to-back repeats of each document, describe the longest, and digest all of them and the text without them."""
    found = collapse_periodic_runs(docs)
    # The longest run first; of equally long ones the first, then that with the smallest period.
    longest = F.array_min(F.transform("runs", lambda x: F.struct((-x["length"]).alias("shorter"), x["start"].alias("start"), x["period"].alias("period"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).withColumn("length", -F.col("longest.shorter"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "length",
        "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whole_document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences of up to 2,048 tokens as best fit gives, uncut where they fit."""
    return pack_whole_documents(_table(spark, folder, "documents"))
