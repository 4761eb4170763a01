"""Group texts by the similarity of their word shingles, given which sets of shingles may be similar.

Candidate sets that are connected form a cluster. A cluster is compared in tiles of bounded size. If it has several,
each tile first gets the cluster's hub, one set that most members of a large group of near copies resemble. Only sets
left unconnected to the hub then meet all others of a similar size, so the work grows with the group, not its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickback.llm.components import connected_components
from clickback.llm.storage import BROADCAST_ROWS, sent_if_few, stored, stored_for_join
from clickback.llm.textblocks import RangeHashes, TextBlock, mixed, text_blocks

#: Bytes of shingle hashes in one side of a tile.
TILE_BYTES = 8 << 20

#: Sets of a tile and their sides; gives links (places of two sets) that connect the same sets as all links do. If there
#: are two sides, sets of one side are not compared with each other.
Linker = Callable[[list[np.ndarray], np.ndarray], Iterator[tuple[int, int]]]


def shingle_sets(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted hashes of its distinct shingles; all words as one shingle if they are fewer."""
    hashes = RangeHashes(block.word_symbols(lower=True))
    windows = hashes.windows(width)
    windows = np.append(windows, np.zeros(len(block.word_start) - len(windows), np.uint64))
    for first, end in zip(block.first_word[:-1].tolist(), block.first_word[1:].tolist(), strict=True):
        if end - first >= width:
            yield np.unique(windows[first:end - width + 1])
        elif end > first:
            yield hashes.of(np.array([first]), np.array([end]))
        else:
            yield windows[:0]


def set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.array([np.add.reduce(mixed(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def set_keys(docs: DataFrame, width: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """set and key for each key of each set; a task gives those of each distinct set once, so exact copies add little."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for _, block in text_blocks(batches):
            sets, keys = [], [np.empty(0, np.int64)]
            for shingles in shingle_sets(block, width):
                if len(shingles) and (number := set_id(shingles)) not in seen:
                    seen.add(number)
                    sets.append(number)
                    keys.append(keys_of(shingles).view(np.int64))
            repeated = np.repeat(np.array(sets, np.int64), [len(k) for k in keys[1:]])
            yield pa.RecordBatch.from_pydict({"set": pa.array(repeated), "key": pa.array(np.concatenate(keys))})

    return docs.select("text").mapInArrow(describe, "set long, key long")


def _described(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and set of each row; equal sets have equal numbers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            shingles = list(shingle_sets(block, width))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in shingles], pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in shingles], pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "set"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_hash long, n_shingles long, set long")


def _chunks(rows: Column) -> Column:
    """How many chunks the sets of the chosen rows fill."""
    return F.coalesce(F.ceil(F.sum(F.when(rows, F.col("n_shingles"))) * 8 / TILE_BYTES), F.lit(0))


def _first_tiles(members: DataFrame, large: DataFrame) -> DataFrame:
    """One tile for each member of a cluster, and all tiles of its cluster for the hub."""
    dealt = members.join(large, "cluster", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod("set", "chunks")
    places = F.when(F.col("set") == F.col("cluster"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array(own))
    return dealt.select("set", "doc_id", "text_hash", F.explode(places).alias("chunk"), "cluster").select(
        "set", "doc_id", "text_hash", F.xxhash64("cluster", "chunk").alias("tile"), F.lit(0).alias("side"))


def _rest_tiles(members: DataFrame, percent: int) -> DataFrame:
    """The tiles in which members not connected to their hub (`rest`) meet all members of a similar size.

    Similar sets lie in one size band or in two neighbours. The members of a band are dealt into chunks, first those of
    the rest. Each pair of chunks that can hold a new link is a tile.
    """
    growth = F.lit(math.log(100 / percent))
    members = members.withColumn("band", F.floor(F.log("n_shingles") / growth + 1e-9))
    sizes = stored(members.groupBy("cluster", "band").agg(_chunks(F.col("rest")).alias("rests"), _chunks(~F.col("rest")).alias("others")))

    def beside(step: int, name: str) -> DataFrame:
        return sizes.select("cluster", (F.col("band") - step).alias("band"), F.struct("rests", "others").alias(name))

    sizes = sizes.join(beside(1, "above"), ["cluster", "band"], "left").join(beside(-1, "below"), ["cluster", "band"], "left")
    dealt = members.join(sizes, ["cluster", "band"]).withColumn(
        "chunk", F.when(F.col("rest"), F.pmod("set", "rests")).otherwise(F.col("rests") + F.pmod("set", "others")))

    band, chunk = F.col("band"), F.col("chunk")

    def tiles(rests: Column, others: Column, make: Callable[[Column], Column]) -> Column:
        count = F.when(F.col("rest"), rests + others).otherwise(rests)
        return F.when(count > 0, F.transform(F.sequence(F.lit(0).cast("long"), count - 1), make)).otherwise(F.array())

    def tile(lower: Column, first: Column, second: Column, step: int, side: Column) -> Column:
        return F.struct(F.xxhash64("cluster", lower, first, second, F.lit(step)).alias("tile"), side.alias("side"))

    own = tiles(F.col("rests"), F.col("others"),
                lambda c: tile(band, F.least(c, chunk), F.greatest(c, chunk), 0, (chunk > c).cast("int")))
    up = tiles(F.col("above.rests"), F.col("above.others"), lambda c: tile(band, chunk, c, 1, F.lit(0)))
    down = tiles(F.col("below.rests"), F.col("below.others"), lambda c: tile(band - 1, c, chunk, 1, F.lit(1)))
    names = ["set", "doc_id", "text_hash"]
    return dealt.select(*names, F.explode(F.concat(own, up, down)).alias("t")).select(*names, "t.*")


def _links(tiled: DataFrame, docs: DataFrame, width: int, linker: Linker) -> DataFrame:
    """Links (u, v) between the sets of each tile."""
    wanted = stored(tiled.groupBy("doc_id", "text_hash").agg(
        F.first("set").alias("set"), F.collect_list(F.struct("tile", "side")).alias("tiles")))
    if (wanted.agg(F.sum(F.size("tiles"))).first()[0] or 0) <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            shingles = list(shingle_sets(block, width))
            yield pa.RecordBatch.from_arrays(
                [part.column("set"), part.column("tiles"), pa.array([s.view(np.int64) for s in shingles], pa.list_(pa.int64())),
                 pa.array([set_id(s) for s in shingles], pa.int64())], names=["set", "tiles", "shingles", "found"])

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    texts = texts.select("text", "set", "tiles")
    sets = texts.mapInArrow(rebuild, "set long, tiles array<struct<tile: long, side: int>>, shingles array<long>, found long")
    spread = sets.filter("set = found").select("set", "shingles", F.explode("tiles").alias("t")).select("t.*", "set", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "tile"):
            ids, first = np.unique(group.column("set").to_numpy(), return_index=True)
            if len(ids) > 1:
                column = group.column("shingles").combine_chunks()
                sets = [column[i].values.to_numpy().view(np.uint64) for i in first.tolist()]
                pairs = list(linker(sets, group.column("side").to_numpy()[first]))
                if pairs:
                    u, v = np.array(pairs).T
                    yield pa.RecordBatch.from_pydict({"u": pa.array(ids[u]), "v": pa.array(ids[v])})

    return spread.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "u long, v long")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal keys, one table for each key, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in zip(edges[:-2], edges[1:-1], strict=True):
            yield pa.Table.from_batches([*waiting, batch.slice(start, end - start)])
            waiting = []
        waiting.append(batch.slice(edges[-2]))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _groups(candidates: DataFrame, described: DataFrame, docs: DataFrame, width: int, percent: int, linker: Linker) -> DataFrame:
    """Each linked set (node) with the smallest set that it reaches (root)."""
    ids = described.filter("set is not null").groupBy("set").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"))
    ids = ids.select("set", "first.doc_id", "first.text_hash", "n_shingles")
    clusters = connected_components(candidates).withColumnsRenamed({"node": "set", "root": "cluster"})
    members = stored(clusters.join(ids, "set"))
    large = stored(members.groupBy("cluster").agg(_chunks(F.lit(True)).alias("chunks")).filter("chunks > 1"))
    one_tile_each, large = large.isEmpty(), sent_if_few(large)
    links = stored(_links(_first_tiles(members, large), docs, width, linker))
    groups = connected_components(links)
    if one_tile_each:
        return groups
    rooted = members.join(large, "cluster", "left_semi").join(groups.withColumnRenamed("node", "set"), "set", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "set")))
    hubs = stored_for_join(rooted.filter("set = cluster").select("cluster", F.col("root").alias("hub_root")))
    divided = rooted.join(hubs, "cluster").withColumn("rest", F.col("root") != F.col("hub_root"))
    unfinished = stored_for_join(divided.filter("rest").select("cluster").distinct())
    divided = stored(divided.join(unfinished, "cluster", "left_semi"))
    return connected_components(links.unionAll(_links(_rest_tiles(divided, percent), docs, width, linker)))


def grouped(docs: DataFrame, candidates: DataFrame, width: int, percent: int, linker: Linker) -> DataFrame:
    """doc_id, text_hash, n_shingles and root of each row; linked rows have one root, those without shingles none.

    `candidates` holds edges (u, v) between sets; only sets they connect are compared, by `linker`. No set may be linked
    to one with less than `percent` in a hundred of its shingles.
    """
    described = stored(_described(docs, width))
    groups = _groups(candidates, described, docs, width, percent, linker)
    rooted = described.join(groups.withColumnRenamed("node", "set"), "set", "left")
    return rooted.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "set").alias("root"))


def document_components(rooted: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id with the same root, for the rows of `grouped`."""
    smallest = stored(rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
