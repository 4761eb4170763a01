"""Random strings against identifiers that the models were not trained on; all of them are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from clickback.llm import secret_scan
from clickback.llm.textblocks import text_blocks

# identifiers as code, addresses and file names hold them
IDENTIFIERS = """getHttpResponseCode handle_user_request_timeout MAX_CONNECTION_RETRIES src/main/resources/templates
application-development-settings XMLDocumentBuilderFactory test_returns_empty_list_when_missing createOrReplaceTempView
SPARK_EXECUTOR_MEMORY_OVERHEAD docs/getting-started/installation customer_invoice_2024-05-17 internationalization
backgroundColorTransition DEFAULT_CHARACTER_ENCODING node_modules/typescript/lib release-notes-version-12
calculateMonthlyInterestRate 2024-01-31/2024-02-29 00000000000000000000 1234567890123456 user-profile-picture-small
ThreadPoolExecutorService ================== -------------------- shipping_address_postal_code""".split()


def flagged(strings: list[str], ratios: np.ndarray) -> set[str]:
    frame = pa.RecordBatch.from_pydict({"text": pa.array(strings)})
    found = set()
    for _, block in text_blocks(iter([frame])):
        for _, start, _ in secret_scan.random_spans(block, np.arange(len(block.word_start)), ratios):
            found.add(strings[int(np.searchsorted(block.bounds, start, side="right")) - 1])
    return found


def test_identifiers_pass_and_random_strings_are_found(spark, data_root):
    ratios = secret_scan.secret_model(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    rng = random.Random(77)
    secrets = ["".join(rng.choices(alphabet, k=rng.randint(20, 40))) for alphabet in secret_scan.ALPHABETS for _ in range(200)]
    assert len(flagged(secrets, ratios)) >= 0.95 * len(secrets)
    assert len(flagged(IDENTIFIERS, ratios)) <= 1
    words = {w.lower() for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id % 7 = 0").collect()
             for w in re.findall("[A-Za-z][a-z]{3,}", r["text"] or "")}
    held_out = secret_scan.labelled_samples(sorted(words), seed=5)[0]
    assert len(flagged(held_out, ratios)) <= 0.01 * len(held_out)


def test_a_corpus_without_frequent_words_has_no_random_strings(spark):
    ratios = secret_scan.secret_model(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert not flagged(["q8ZkP2vXn7LwTb4RfYc9"], ratios)
