"""Link texts whose word shingles have a high Jaccard similarity, and group the linked ones.

A text's set of shingles is cut into parts by hash value. Two sets that are similar enough differ in fewer places
than there are parts, so they share several whole parts, and one of these is rare: parts found in many texts, such as
those of a common passage, are left aside. Sets that share no rare part are never compared. Sets connected by rare
parts form a cluster. Inside the tiles of a cluster, sizes and hashed bitmaps bound the overlap of a pair from above
before the sorted sets are intersected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickback.llm.set_clusters import document_components, grouped, set_keys
from clickback.llm.storage import stored, stored_for_join
from clickback.llm.textblocks import mixed

#: Growth of set sizes from one band to the next, for the shared parts.
BAND_GROWTH = 1.5
#: Bands that a key can name; the last one starts at 10 ** 11 shingles.
BANDS = 64


@dataclass(frozen=True)
class Band:
    """How sets with `low` to `high` shingles are cut into parts.

    Similar sets of a band differ in at most `differ` places. There are more parts than that: each set can leave out
    its `spare` emptiest parts and, of the others, the `spare` most frequent ones, and still shares a part with every
    similar set, since both rank a shared part alike.
    """

    low: int
    high: int
    differ: int

    @classmethod
    def of(cls, number: int, percent: int) -> Band:
        low, high = math.ceil(BAND_GROWTH ** number), math.ceil(BAND_GROWTH ** (number + 1)) - 1
        return cls(low, high, 2 * high * (100 - percent) // (100 + percent))

    @property
    def spare(self) -> int:
        return (self.differ + 7) // 8

    @cached_property
    def bounds(self) -> np.ndarray:
        """Smallest hash of each part."""
        parts = self.differ + 1 + 2 * self.spare
        return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


@lru_cache(1_000)
def _band(number: int, percent: int) -> Band:
    return Band.of(number, percent)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, without the emptiest ones; the last bits name the band."""
    size = len(shingles)
    number = int(math.log(size, BAND_GROWTH))
    while _band(number + 1, percent).low <= size:
        number += 1
    while _band(number, percent).low > size:
        number -= 1
    keys = []
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles))))
    while 100 * size >= percent * _band(number, percent).low:  # also where a larger similar set would be
        band = _band(number, percent)
        edges = np.append(np.searchsorted(shingles, band.bounds), size)
        fullest = np.argsort(np.diff(edges), kind="stable")[band.spare:]
        content = sums[edges[fullest + 1]] - sums[edges[fullest]]
        hashes = mixed(content + fullest.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys.append(hashes & ~np.uint64(BANDS - 1) | np.uint64(number))
        number += 1
    return np.concatenate(keys)


def _candidates(keys: DataFrame, percent: int) -> DataFrame:
    """Edges (u, v) that connect all sets with a rare part in common.

    A set has `spare` parts too many. Those that no other set holds are the rarest, so a set with few shared parts
    keeps none of them.
    """
    same = Window.partitionBy("key")
    shared = keys.select("set", "key", F.min("set").over(same).alias("low"), F.max("set").over(same).alias("high"),
                         F.count("*").over(same).alias("n")).filter("low < high").select("set", "key", "n").distinct()
    spare = F.lit([_band(number, percent).spare for number in range(BANDS)])
    band = F.col("key").bitwiseAND(BANDS - 1)
    commonest = Window.partitionBy("set", band).orderBy(F.desc("n"), "key")
    rare = shared.withColumn("place", F.row_number().over(commonest)).filter(F.col("place") > F.get(spare, band.cast("int")))
    return rare.select(F.col("set").alias("u"), F.min("set").over(same).alias("v")).filter("u > v").distinct()


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of a tile that connect the same sets as all links do.

    Sets already connected are not compared again. With two sides, only pairs across them are.
    """
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(6, int(2 * sizes.mean()).bit_length())
    bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, shingles in enumerate(sets):
        at = shingles & np.uint64(bits - 1)
        np.bitwise_or.at(bitmaps[i], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    label = np.arange(len(sets))
    two = side.any() and not side.all()
    for i in range(len(sets) - 1):
        if i % 64 == 0 and (label == label[0]).all():
            return
        others = np.flatnonzero((label[i + 1:] != label[i]) & ((side[i + 1:] != side[i]) | (not two))) + i + 1
        needed = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
        others = others[np.minimum(sizes[i], sizes[others]) >= needed]
        for start in range(0, len(others), 4096):
            near = others[start:start + 4096]
            needed = -(-percent * (sizes[i] + sizes[near]) // (100 + percent))
            missing = np.bitwise_count(bitmaps[i] & ~bitmaps[near]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(bitmaps[near] & ~bitmaps[i]).sum(axis=1, dtype=np.int64)
            possible = np.minimum(sizes[i] - missing, sizes[near] - extra) >= needed
            for j, least in zip(near[possible].tolist(), needed[possible].tolist(), strict=True):
                if label[i] != label[j] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= least:
                    label[label == label[j]] = label[i]
                    yield i, j


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    keys = set_keys(docs, width, partial(part_keys, percent=percent))
    return grouped(docs, _candidates(keys, percent), width, percent, partial(similar_pairs, percent=percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to.

    Two documents are linked if their sets of `width`-word shingles (A-Z as a-z) have a Jaccard similarity of at
    least `percent` in a hundred; links chain. Texts with fewer words are one shingle. Null, empty and blank texts
    have no shingles and are linked to nothing. Repeated rows are linked like any equal texts. Rows without a
    doc_id are grouped, but never give a component its id; a component of such rows alone has none.
    """
    return document_components(_grouped(docs, width, percent))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that with the smallest doc_id. Same columns.

    Rows without a doc_id stay; of rows that repeat both doc_id and text, at most one stays. Different texts that
    share a doc_id are documents of their own.
    """
    rooted = _grouped(docs, width, percent).filter("doc_id is not null")
    document = F.struct("doc_id", "text_hash")
    first = stored(rooted.filter("root is not null").groupBy("root").agg(F.min(document).alias("first")))
    kept = F.coalesce(document == F.col("first"), F.lit(True))
    judged = rooted.join(first, "root", "left").groupBy("doc_id", "text_hash").agg(F.min(kept).alias("kept"), F.count("*").alias("n"))
    special = stored_for_join(judged.filter("n > 1 or not kept"))
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    keys = ["doc_id", "text_hash"]
    once = keyed.join(special.select(*keys), keys, "left_anti")
    repeated = keyed.join(special.filter("kept").select(*keys), keys, "left_semi").dropDuplicates(keys)
    return once.select("row.*").unionAll(repeated.select("row.*"))
