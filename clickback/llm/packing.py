"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickback.llm.storage import stored
from clickback.llm.textblocks import text_blocks

END_OF_DOCUMENT = (0).to_bytes(4, "little")
#: Pieces of text remembered with their ids, in each task.
CACHED_PIECES = 1_000_000
#: Bins with no more free places than this take no part in later rounds.
NEARLY_FULL = 2
#: Bins packed at a time; bounds the memory of a task.
LOT = 100_000
FAN_IN = 8
# A space between two other characters always starts a new token group of byte-level BPE, so the parts can be
# tokenized one by one. Most texts have no other spaces.
_between_words = re.compile(r"(?<=\S) (?=\S)")
_two_spaces = re.compile(r"\s\s")


class PieceTokenizer:
    """Ids of whole texts as little-endian bytes; words seen before are looked up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer  # only where tokens are made

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(names) or r"(?!)")
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.ids: dict[str, bytes] = {}

    def _encoded(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with a space before them, or with the line break that they start with.

        They are tokenized many at a time, unless they hold other white space: a line break between two words is
        a token of its own.
        """
        after_space, after_break = [], []
        for word in words:
            bare = word[1:] if word[0] == "\n" else word
            if bare.split() != [bare]:
                self.ids[word] = self._encoded(word if word[0] == "\n" else f" {word}")
            elif bare is word:
                after_space.append(word)
            else:
                after_break.append(word)
        for part, text, kept in self._bulks(after_space, after_break):
            ids = np.frombuffer(self._encoded(text), "<u4")
            data, breaks = ids.tobytes(), (4 * np.flatnonzero(ids == self.line_break)).tolist()
            for word, begin, end in zip(part, breaks[:-1], breaks[1:], strict=True):
                self.ids[word] = data[begin + 4 - kept:end]

    @staticmethod
    def _bulks(after_space: list[str], after_break: list[str]) -> Iterator[tuple[list[str], str, int]]:
        """Words, their joint text between line breaks, and how many bytes of the break's id belong to each word."""
        for start in range(0, len(after_space), 2_000):
            part = after_space[start:start + 2_000]
            yield part, "." + "".join(f"\n {word}" for word in part) + "\n.", 0
        for start in range(0, len(after_break), 2_000):
            part = after_break[start:start + 2_000]
            yield part, "." + "".join(part) + "\n.", 4

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        # the tokenizer finds its special tokens before it splits words, so such texts are tokenized whole
        split = [[text] if self.special.search(text) else _between_words.split(text) if text[:1].isspace() or text[-1:].isspace() or _two_spaces.search(text)
                 else text.replace("\n", " \n").split(" ") for text in texts]
        if len(self.ids) > CACHED_PIECES:
            self.ids.clear()
        self._learn(list(set().union(*(words[1:] for words in split)) - self.ids.keys()))
        for first, *words in split:
            yield self._encoded(first) + b"".join(map(self.ids.__getitem__, words))


@lru_cache(1)
def _tokenizer(path: str) -> PieceTokenizer:
    """One for all tasks of a Python worker."""
    return PieceTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most `length` ids: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    A document's ids end with id 0, so a null or empty text is one piece of one id. A document that fits stays
    whole; a longer one is cut so that all pieces but the first are full. Repeated rows are packed again.
    """
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
              *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32"))]
    schema = T.StructType(fields + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for part, _ in text_blocks(batches):
            rows = []
            texts = [text or "" for text in part.column("text").to_pylist()]
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids += END_OF_DOCUMENT
                count = len(ids) // 4
                start, end = 0, (count - 1) % length + 1
                for piece in range((count + length - 1) // length):
                    cut = ids[4 * start:4 * end]
                    rows.append((row, piece, start, end - start, zlib.crc32(cut), np.frombuffer(cut, "<i4") if with_ids else None))
                    start, end = end, end + length
            row, *columns = zip(*rows, strict=True)
            arrays = [part.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())), strict=True))]
            yield pa.RecordBatch.from_arrays(arrays[:len(schema)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: items by falling length, each into the open bin where it leaves the least room."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free places
    free = 0  # bit n: some open bin has n free places
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if room > size:
            open_bins[room - size].append(chosen)
            free |= 1 << (room - size)
    return bins


def _pack_lot(lot: pa.Table, capacity: int) -> pa.RecordBatch:
    """Merge bins: each row is a bin with its members and their offsets."""
    lengths = lot.column("filled").to_numpy()
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    sizes = lengths[order]
    before = np.cumsum(sizes) - sizes
    firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    shift = before - np.repeat(before[firsts], np.diff(firsts, append=len(order)))
    members = lot.column("members").combine_chunks().take(pa.array(order))
    counts = members.value_lengths().to_numpy()
    flat = members.flatten()
    names = [f.name for f in flat.type]
    fields = [flat.field(name) for name in names]
    at = names.index("offset")
    fields[at] = pc.add(fields[at], pa.array(np.repeat(shift, counts)))
    ends = np.append(np.concatenate(([0], np.cumsum(counts)))[firsts], len(flat))
    merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names=names))
    return pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(sizes, firsts)), merged], names=["filled", "members"])


def _round(bins: DataFrame, capacity: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= LOT:
                yield _pack_lot(pa.Table.from_batches(waiting), capacity)
                waiting = []
        if waiting:
            yield _pack_lot(pa.Table.from_batches(waiting), capacity)

    return stored(bins.mapInArrow(pack, bins.schema))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`: a gapless packing of pieces into sequences of at most `capacity` ids.

    Every partition packs its own pieces best-fit. Full and nearly full sequences are done; the others go on as
    items to an eighth of the partitions, and so on, until one lot holds them all or a round saves under one in a
    hundred. An empty table gives an empty result.
    """
    item = F.struct(*pieces.columns, F.lit(0).cast("long").alias("offset"))
    pieces = stored(pieces)
    full = pieces.filter(F.col("length") == capacity).select(F.col("length").alias("filled"), F.array(item).alias("members"))
    bins = pieces.filter(F.col("length") < capacity).select(F.col("length").alias("filled"), F.array(item).alias("members"))
    done, open_before, partitions = [full], None, pieces.rdd.getNumPartitions()
    while True:
        packed = _round(bins, capacity)
        underfull = packed.filter(F.col("filled") < capacity - NEARLY_FULL)
        count = underfull.count()
        if partitions == 1 and count <= LOT or open_before is not None and count > 0.99 * open_before:
            done.append(packed)
            break
        done.append(packed.filter(F.col("filled") >= capacity - NEARLY_FULL))
        partitions = 1 if count <= LOT else max(-(-partitions // FAN_IN), -(-count // LOT))
        bins, open_before = underfull.repartition(partitions), count
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionAll(more)
    placed = sequences.withColumn("sequence_id", F.monotonically_increasing_id()).select("sequence_id", F.explode("members").alias("_m"))
    return placed.select("_m.*", "sequence_id").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and pack them; see tokenized_pieces and pack_pieces."""
    pieces = tokenized_pieces(docs, tokenizer_path, length, with_ids)
    if not with_ids:
        return pack_pieces(pieces, length)
    # the ids join their places at the end, so that they don't move in every round
    columns = pieces.columns
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.drop("ids"), length)
    return places.join(pieces.select("_row", "ids"), "_row").select(*columns, "sequence_id", "offset")
