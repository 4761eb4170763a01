"""Documents with repeated or missing ids, and columns with unusual names, where near copies are grouped or removed."""

from __future__ import annotations

from clickback.llm import shingle_join


def near_copy(name: str, last: str, words: int = 100) -> str:
    return " ".join(f"{name}{i}" for i in range(words)) + f" {last}"


def test_row_without_id_links_its_neighbours(spark):
    words = [f"w{i}" for i in range(60)]
    texts = {1: words, None: [*words[:-4], "a", "b", "c", "d"], 9: ["e", "f", "g", "h", *words[4:-4], "a", "b", "c", "d"]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs, width=3, percent=80).collect()}
    assert found == {1: 1, 9: 1, None: 1}


def test_columns_with_unusual_names_stay(spark):
    rows = [(1, near_copy("a", "x"), 5, "u"), (2, near_copy("a", "y"), 6, "v"), (3, near_copy("b", "x"), 7, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text_hash long, `meta.url` string")
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]


def test_unique_text_stays_beside_a_near_copy_with_its_id(spark):
    text = near_copy
    rows = [(1, text("a", "x")), (5, text("a", "y")), (5, text("b", "x")), (7, text("b", "y")), (7, text("c", "x")), (7, text("c", "x")),
            (8, text("d", "x")), (8, text("e", "x")), (9, text("d", "y")), (9, text("e", "y"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in shingle_join.one_of_each_group(docs).collect())
    assert kept == sorted([rows[0], rows[2], rows[4], rows[6], rows[7]])
