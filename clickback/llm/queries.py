"""Corpus jobs over the tables of a folder; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.llm import (
    decontamination, licenses, line_quality, minhash_join, packing, periodic_runs, repeats, secret_scan, sharding, shingle_join,
    source_divergence, storage, warc,
)

SHARDS = 40
SEQUENCE_TOKENS = 2048


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that training documents contain."""
    docs = table(spark, folder, "documents")
    return decontamination.contaminated(docs, table(spark, folder, "benchmark"), ["doc_id"])


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.recognise_licenses(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, by fixed patterns and by character models of random strings and identifiers."""
    docs = table(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.secret_model(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    measured = line_quality.clean_documents(table(spark, folder, "documents"), with_text=False)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           "kept", "lost_words")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read the records back."""
    place = f"{storage.shared_folder(spark)}/archives"
    archives = warc.write_archives(table(spark, folder, "pages"), place)
    records = warc.read_archives(archives, place, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"), width=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 35-word passages found again anywhere."""
    found = repeats.without_repeats(table(spark, folder, "documents"), repeats.WORDS, 35, with_text=False)
    return found.select("doc_id", F.col("n_symbols").alias("n_words"), "n_removed", "kept_sha256", "n_spans")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings found again anywhere."""
    found = repeats.without_repeats(table(spark, folder, "documents"), repeats.BYTES, 200, with_text=False)
    return found.select("doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def looping_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the one that repeats most often, and digests of runs and rest."""
    def order(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        later = F.struct(a["start"], a["period"]) > F.struct(b["start"], b["period"])
        return F.when(more > less, -1).when(more < less, 1).when(later, 1).otherwise(-1)

    found = periodic_runs.find_periodic_runs(docs).withColumn("top", F.get(F.array_sort("runs", order), F.lit(0)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.call_function("div", 1000 * F.col("top.length"), F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the sources of each language are apart, and which terms set a source apart."""
    return source_divergence.divergence_audit(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their five-word shingles, and which to keep."""
    return minhash_join.near_duplicates(table(spark, folder, "documents"))
