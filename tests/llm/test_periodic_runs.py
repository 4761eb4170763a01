"""Periodic runs against a search over every period and start."""

from __future__ import annotations

import random

import pytest

from clickback.llm.periodic_runs import find_periodic_runs


def runs_by_search(words: list[str], least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and len(stretch) >= max(least, repeats * period) and not shorter:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts() -> list[list[str]]:
    """Word lists joined from loops with periods of 1 to 60 words and few or many different words."""
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            period, kinds = rng.choice([1, 2, 5, 8, 9, 10, 11, 13, 17, 26, 40, 60]), rng.choice([1, 2, 3, 50])
            loop = [f"w{rng.randrange(kinds)}" for _ in range(period)]
            words += (loop * 5)[:rng.randint(1, 5 * period)]
        texts.append(words)
    return texts


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (6, 3), (10, 4)])
def test_runs_and_collapsed_texts_match_a_search(spark, least, repeats):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, " \n".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row for row in find_periodic_runs(docs.repartition(3), least, repeats).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(texts):
        runs = runs_by_search(words, least, repeats)
        assert [tuple(run) for run in found[i].runs] == runs
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert found[i].collapsed_text == " ".join(word for place, word in enumerate(words) if place not in dropped)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (None, "a " * 30, 1), (5, "a " * 30, 1), (5, "a " * 30, 1), (6, "word", 0)]
    docs = spark.createDataFrame([(i, text, 0) for i, text, _ in rows], "doc_id long, text string, runs int")
    found = find_periodic_runs(docs).collect()
    assert sorted((str(r.doc_id), len(r.runs), r.collapsed_text) for r in found) == sorted(
        (str(i), n, "a" if n else (text or "").strip()) for i, text, n in rows)
    assert find_periodic_runs(docs.limit(0)).count() == 0
