"""Find every place of a text that lies in a long string found again anywhere in the corpus.

Each window of a text is assigned to one anchor: the short string inside it with the smallest hash. Equal windows have
equal anchors at equal distance, so the runs of windows with one anchor - segments - need comparing only with the
segments of the same anchor. Segments found twice as a whole are repeated throughout. Of the others, those whose
anchor recurs go to reference shards, where a resolver compares their contents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickback.llm import suffix_array, suffix_automaton
from clickback.llm.storage import stored
from clickback.llm.textblocks import RangeHashes, TextBlock, text_blocks

#: Bytes of contents that a shard gathers before it compares them.
SHARD_BYTES = 1 << 20
#: An anchor with more segments than this has them compared window by window instead of in one shard.
SHARED_SEGMENTS = 2_000

#: Contents of a shard, whether each occurs twice as a whole, and a width; gives for each content where the
#: windows of that width start that the shard holds twice or more.
Resolver = Callable[[list[np.ndarray], list[bool], int], list[np.ndarray]]


@dataclass(frozen=True)
class Unit:
    """What a text is a sequence of - words or bytes - and how contents are compared."""

    words: bool
    repeated_windows: Resolver

    def symbols(self, block: TextBlock) -> np.ndarray:
        return block.word_symbols() if self.words else block.byte_symbols()

    def first(self, block: TextBlock) -> np.ndarray:
        """Where each row starts in the sequence."""
        return block.first_word if self.words else block.bounds

    def values(self, block: TextBlock) -> np.ndarray:
        return block.word_symbols().view(np.int64) if self.words else block.data

    def read(self, content: bytes) -> np.ndarray:
        return np.frombuffer(content, np.int64 if self.words else np.uint8).astype(np.int64)

    def marker(self, number: int) -> list[int]:
        """Two symbols outside the values of bytes that stand for the anchor with this number."""
        return [256 + number // 700, 256 + number % 700]


WORDS = Unit(True, suffix_automaton.repeated_windows)
BYTES = Unit(False, suffix_array.repeated_windows)


def anchor_width(width: int) -> int:
    return (width + 1) // 2


def anchors(hashes: np.ndarray, count: int) -> np.ndarray:
    """For each position the place of the smallest of the next `count` hashes, the first of equal ones."""
    value, place, reach = hashes, np.arange(len(hashes)), 1
    while reach < count:
        step = min(reach, count - reach)
        later = value[step:] < value[:-step]
        value, place = np.where(later, value[step:], value[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    return place


def block_segments(block: TextBlock, unit: Unit, width: int) -> dict[str, np.ndarray]:
    """Segments of the rows of a block: row, start and end in the row, place and hash of the anchor, hash of the whole."""
    sequence, first = unit.symbols(block), unit.first(block)
    hashes = RangeHashes(sequence)
    empty = {name: np.empty(0, np.int64) for name in ("row", "start", "end", "place", "anchor", "whole")}
    if len(sequence) < width:
        return empty
    short = hashes.windows(anchor_width(width))
    place = anchors(short, width - anchor_width(width) + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = row[:len(place)] == row[width - 1:]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | (row[1:len(place)] != row[:len(place) - 1])
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last) + width
    if not len(start):
        return empty
    zero = first[row[start]]
    return {"row": row[start], "start": start - zero, "end": end - zero, "place": place[start] - zero,
            "anchor": short[place[start]].view(np.int64), "whole": hashes.of(start, end).view(np.int64)}


def _segments(docs: DataFrame, unit: Unit, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            text = part.column("text_hash").to_numpy(zero_copy_only=False)
            _, first, copies = np.unique(text, return_index=True, return_counts=True)
            weight = np.zeros(len(text), np.int64)
            weight[first] = copies
            found = block_segments(block, unit, width)
            one = weight[found["row"]] > 0
            found = {name: values[one] for name, values in found.items()}
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(found["anchor"]), "whole": pa.array(found["whole"]), "text_hash": pa.array(text[found["row"]]),
                "start": pa.array(found["start"], pa.int32()), "end": pa.array(found["end"], pa.int32()),
                "place": pa.array(found["place"], pa.int32()),
                "twice": pa.array(weight[found["row"]] > 1)})

    return docs.select("text_hash", "text").mapInArrow(
        cut, "anchor long, whole long, text_hash long, start int, end int, place int, twice boolean")


def _recurring(segments: DataFrame) -> DataFrame:
    """Segments whose anchor recurs, with `twice` for those found again as a whole, and what else a shard needs."""
    of_anchor = Window.partitionBy("anchor")
    in_order = of_anchor.orderBy("whole")
    before, after = F.lag("whole").over(in_order), F.lead("whole").over(in_order)
    marked = segments.select(
        "*", (F.coalesce(before == F.col("whole"), F.lit(False))).alias("again"),
        (F.coalesce(after == F.col("whole"), F.lit(False))).alias("later"), (before.isNotNull() | after.isNotNull()).alias("shared"))
    marked = marked.filter("shared or twice").withColumn("twice", F.expr("twice or again or later"))
    different = F.sum(F.when(~F.col("again"), 1).otherwise(0)).over(of_anchor)
    alone = F.sum(F.when(~F.col("twice"), 1).otherwise(0)).over(of_anchor)
    return marked.select("anchor", "text_hash", "start", "end", "place", "twice", different.alias("different"),
                         ((alone > 0) & ~F.col("again")).alias("compared"))


def _contents(docs: DataFrame, wanted: DataFrame, unit: Unit, width: int) -> DataFrame:
    """The wanted segments with their contents, anchors left out."""
    item = F.struct("anchor", "start", "end", "place", "twice", "crowded")
    by_text = stored(wanted.groupBy("text_hash").agg(F.collect_list(item).alias("segments")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, skip = set(), anchor_width(width)
        for part, block in text_blocks(batches):
            values, first, rows = unit.values(block), unit.first(block), []
            for row, text in enumerate(part.column("text_hash").to_pylist()):
                if text in done:
                    continue
                done.add(text)
                for s in part.column("segments")[row].as_py():
                    a, b, c, d = (int(first[row]) + at for at in (s["start"], s["place"], s["place"] + skip, s["end"]))
                    if s["crowded"]:  # each window by itself, under its own hash
                        windows = RangeHashes(values[a:d].astype(np.uint64) + np.uint64(1)).windows(width).view(np.int64)
                        rows += [(int(key), text, s["start"] + at, None, None, s["twice"]) for at, key in enumerate(windows)]
                    else:
                        rows.append((s["anchor"], text, s["start"], values[a:b].tobytes(), values[c:d].tobytes(), s["twice"]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.bool_()), strict=True)], names=names)

    names = ["anchor", "text_hash", "start", "left", "right", "twice"]
    joined = docs.select("text_hash", "text").join(by_text, "text_hash")
    return joined.mapInArrow(cut, "anchor long, text_hash long, start int, left binary, right binary, twice boolean")


def _compared(contents: DataFrame, unit: Unit, width: int) -> DataFrame:
    """Spans of the repeated windows of the given contents, each shard taking whole groups with one anchor."""

    def spans(rows: list[dict]) -> pa.RecordBatch:
        numbers: dict[int, int] = {}
        sequences = [np.concatenate((unit.read(r["left"]), unit.marker(numbers.setdefault(r["anchor"], len(numbers))),
                                     unit.read(r["right"]))) for r in rows]
        found = unit.repeated_windows(sequences, [r["twice"] for r in rows], width - anchor_width(width) + 2)
        out = [(r["text_hash"], r["start"] + start, r["start"] + end)
               for r, starts in zip(rows, found, strict=True) if not r["twice"] for start, end in merged(starts, starts + width)]
        return pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
            names=["text_hash", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and row["anchor"] != last:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["left"]) + len(row["right"])
                last = row["anchor"]
        if rows:
            yield spans(rows)

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "text_hash long, start int, end int")


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one; in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.empty(0, np.int64)
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist() if len(new) else [], strict=True))


def without_repeats(docs: DataFrame, unit: Unit, width: int, with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_symbols, n_removed, n_spans, kept_sha256 and, if asked for, what is kept.

    Every word (or byte) inside a window of `width` that also starts anywhere else in the corpus is removed, the
    first copy too. Words are joined by one space. Texts shorter than the window stay whole; null counts as
    empty. Repeated rows repeat each other's text, so both lose it; a null doc_id is carried along.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    recurring = stored(_recurring(_segments(docs, unit, width)))
    wanted = recurring.filter("compared").withColumn("crowded", F.col("different") > SHARED_SEGMENTS)
    contents = stored(_contents(docs, wanted, unit, width))
    single = contents.filter("left is null")
    often = single.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("more")).filter("n > 1 or more")
    crowded = single.join(often, "anchor").select("text_hash", "start", (F.col("start") + width).alias("end"))
    spans = (
        recurring.filter("twice").select("text_hash", "start", "end")
        .unionAll(_compared(contents.filter("left is not null"), unit, width)).unionAll(crowded)
    )
    by_text = stored(spans.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            first, rows = unit.first(block), []
            column = part.column("spans")
            for row in range(block.rows):
                found = column[row].values
                cuts = merged(*(found.field(n).to_numpy().astype(np.int64) for n in ("start", "end"))) if found is not None else []
                size, start = int(first[row + 1] - first[row]), int(first[row])
                edges = [0, *(at for cut in cuts for at in cut), size]
                text = block.data[block.bounds[row]:block.bounds[row + 1]].tobytes()
                pieces = text.split() if unit.words else text
                parts = [pieces[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept = b" ".join(word for some in parts for word in some) if unit.words else b"".join(parts)
                rows.append((size, sum(b - a for a, b in cuts), len(cuts), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns][:len(names)], names=names)

    names = ["doc_id", "n_symbols", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    schema = f"doc_id {kind}, n_symbols long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return docs.join(by_text, "text_hash", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)
