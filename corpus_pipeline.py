"""From raw documents to training sequences: clean, deduplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, folder) and gives the next one its documents, with the columns that came in; the last
gives the token ids of every piece of text and its place in the training sequences. `folder` holds the benchmark table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickback.llm import decontamination, line_quality, packing, queries, secret_scan, shingle_join
from clickback.llm.storage import shared_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject bad documents and drop the bad lines of the others; null and empty texts are rejected."""
    names = ["text" if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)]
    clean = line_quality.clean_documents(docs.toDF(*names)).filter("kept")
    changed = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("clean_text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(changed.get(name, F.col(held)).alias(name) for held, name in zip(names, docs.columns, strict=True)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, directly or in a chain, keep the first by id."""
    return shingle_join.one_of_each_group(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_contaminated(docs, queries.table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and random-looking strings in the texts."""
    return secret_scan.scan_secrets(docs, secret_scan.secret_model(docs), redacted=True)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenized documents in sequences of 2,048 tokens; the result holds the tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each result is kept as Parquet in the shared folder."""
    docs = queries.table(spark, folder, "documents")
    place = f"{shared_folder(spark)}/pipeline-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
