"""Near duplicates by MinHash against comparing all pairs, also where a group fills many tiles."""

from __future__ import annotations

import random

import pytest

from clickback.llm import minhash_join, set_clusters, shingle_join


def components_by_all_pairs(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        count = len(words) - width + 1 if len(words) >= width else min(len(words), 1)
        sets.append({tuple(words[i:i + width]) for i in range(count)})
    root = [i for i, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {rows[i][0]: (len(sets[i]), root[i]) for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies changed a little each time, so that some chain and some fall apart, and odd ones."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "  ", "One two", "one TWO", "one two three four five", "ONE two three four five"]
    for group in range(12):
        words = [f"g{group}w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(rng.choice([1, 4, 25])):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + len(words) // 60 + group % 2)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("operator", "percent", "tile_bytes"), [
    (minhash_join, 85, 8 << 20), (minhash_join, 85, 4_000), (shingle_join, 80, 4_000)])
def test_components_match_all_pairs(spark, rows, operator, percent, tile_bytes, monkeypatch):
    monkeypatch.setattr(set_clusters, "TILE_BYTES", tile_bytes)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = operator.near_duplicates(docs, 5, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_all_pairs(rows, 5, percent)


def test_kept_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text, 1), (2, text, 2), (2, text, 2), (None, text, 3), (7, None, 4)], "doc_id long, text string, component_id int")
    found = sorted((str(r.doc_id), r.component_id, r.kept) for r in minhash_join.near_duplicates(docs).collect())
    assert found == [("2", 2, True), ("2", 2, True), ("4", 2, False), ("7", 7, True), ("None", 2, False)]
    assert minhash_join.near_duplicates(docs.limit(0)).count() == 0


def test_similar_pairs_are_rarely_given_up():
    assert minhash_join.fewest_matches(16, 85, 1e-6) <= 6
    assert minhash_join.fewest_matches(96, 85, 1e-6) > 55
