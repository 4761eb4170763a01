"""The corpus pipeline: its result is enough to build the training sequences, and its stages keep columns and ids right."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clickback.llm import decontamination, packing, queries


def test_sequences_hold_the_tokens_of_the_texts(spark, scratch):
    texts = {n: f"{name} went to the market early and bought some fresh {thing} for the family.\nLater that day it rained on {name}."
             for n, (name, thing) in enumerate([("Anna", "bread"), ("Peter", "apples"), ("Maria", "flowers")])}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "this made up question is in none of the texts above or below")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"]: tokenizer.decode(r["ids"][:-1]) for r in rows} == texts


def test_stages_keep_columns_with_unusual_names(spark):
    text = "\n".join(f"On day {i} the river town of Ab{i} sold {i + 3} boats to Cd{i} again." for i in range(8))
    docs = spark.createDataFrame([(1, text, 7, 8, "u", len(text), True)],
                                 "doc_id long, text string, _id int, _text_hash int, `meta.url` string, n_chars int, kept boolean")
    benchmark = spark.createDataFrame([("short", "the river town"), ("blank", None)], "item_id string, text string")
    good = corpus_pipeline.keep_good_text(spark, docs, "")
    single = corpus_pipeline.keep_one_of_near_copies(spark, good, "")
    clean = decontamination.without_contaminated(single, benchmark)
    assert clean.schema.names == docs.columns and [tuple(r) for r in clean.collect()] == [tuple(r) for r in docs.collect()]
    leak = spark.createDataFrame([("long", text.splitlines()[0])], "item_id string, text string")
    assert decontamination.without_contaminated(single, leak).count() == 0


def test_special_tokens_in_texts_get_the_ids_of_the_tokenizer():
    tokenizer = packing.PieceTokenizer(queries.tokenizer_file())
    texts = ["a plain text", "ends <|endoftext|> and goes on", "<|endoftext|>", "another\nplain text"]
    plain = Tokenizer.from_file(queries.tokenizer_file())
    wanted = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == wanted
