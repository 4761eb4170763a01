"""Group near duplicates through MinHash signatures that are compared only as far as needed.

Texts whose signatures agree in a whole band are candidates. Two candidates compare their signatures batch by batch.
After each batch, the agreement so far gives the probability that the pair is similar enough; once it falls below the
accepted miss probability, the pair is dropped. Pairs that survive all batches are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.llm.set_clusters import document_components, grouped, set_keys
from clickback.llm.storage import stored, stored_for_join
from clickback.llm.textblocks import mixed

#: Bands and the minima in each: a pair with a similarity of 0.85 has no band in common once in 100,000 times.
BANDS, BAND_ROWS = 20, 5
#: Minima compared at a time, and in all.
BATCH, COMPARED = 16, 96
#: Probability at which a similar pair may be dropped after a batch.
MISS = 1e-6

_factors = np.random.default_rng(20190607).integers(0, 1 << 63, max(COMPARED, BANDS * BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` orders of all shingles, the smallest of the set."""
    spread, step = mixed(shingles), max(1, (1 << 17) // size)
    lowest = np.full(size, np.iinfo(np.uint64).max)
    for start in range(0, len(spread), step):
        np.minimum(lowest, (_factors[:size, None] * spread[start:start + step]).min(axis=1), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature."""
    rows = mixed(signature(shingles, BANDS * BAND_ROWS)).reshape(BANDS, BAND_ROWS)
    place = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return mixed((rows * place).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


@lru_cache(1_000)
def fewest_matches(compared: int, percent: int, miss: float) -> int:
    """Fewest equal minima of `compared` with which a pair may still be similar enough.

    If every similarity is equally likely beforehand, the chance that it is at least t after m of n matches is that of
    at most m successes in n + 1 draws with probability t.
    """
    similarity, chance = percent / 100, 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * similarity ** matches * (1 - similarity) ** (compared + 1 - matches)
        if chance >= miss:
            return matches
    return compared


def verified_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int, miss: float) -> Iterator[tuple[int, int]]:
    """Links between sets of a tile that connect the same sets as all links do, but for the accepted misses."""
    signatures = np.stack([signature(s, COMPARED) for s in sets])
    label = np.arange(len(sets))
    two = side.any() and not side.all()
    for i in range(len(sets) - 1):
        if i % 64 == 0 and (label == label[0]).all():
            return
        near = np.flatnonzero((label[i + 1:] != label[i]) & ((side[i + 1:] != side[i]) | (not two))) + i + 1
        matches = np.zeros(len(near), np.int64)
        for start in range(0, COMPARED, BATCH):
            matches += (signatures[near, start:start + BATCH] == signatures[i, start:start + BATCH]).sum(axis=1)
            likely = matches >= fewest_matches(start + BATCH, percent, miss)
            near, matches = near[likely], matches[likely]
        for j in near.tolist():
            if label[i] != label[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    label[label == label[j]] = label[i]
                    yield i, j


def _candidates(docs: DataFrame, width: int) -> DataFrame:
    """Edges (u, v) from each set to the smallest one with a band in common.

    The smallest one is found by an aggregate, so a band that many sets share is no burden for one task.
    """
    keys = stored(set_keys(docs, width, band_keys))
    shared = keys.groupBy("key").agg(F.min("set").alias("v"), F.max("set").alias("high")).filter("v < high").select("key", "v")
    return keys.join(stored_for_join(shared), "key").select(F.col("set").alias("u"), "v").filter("u > v").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85, miss: float = MISS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id it is linked to) and kept.

    Two documents are linked if their sets of `width`-word shingles (A-Z as a-z) have a Jaccard similarity of at
    least `percent` in a hundred; links chain. `kept` is true for the document that names its component. Texts with
    fewer words are one shingle. Null, empty and blank texts have no shingles, are linked to nothing and kept. Rows
    that repeat both id and text are linked, and each of them is kept if one is. Rows without a doc_id link their
    neighbours, but never name a component; they are kept if nothing else names theirs.

    A linked pair is missed with a probability of about `miss` for each batch, and of 1 in 100,000 or less by the bands
    if `percent` is 85 or more; lower values miss more.
    """
    rooted = grouped(docs, _candidates(docs, width), width, percent, partial(verified_pairs, percent=percent, miss=miss))
    return document_components(rooted).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
