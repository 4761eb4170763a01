"""Secrets in texts: fixed patterns, plus strings that look random to character Markov models."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickback.llm.storage import stored
from clickback.llm.textblocks import TextBlock, text_blocks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
VALUE_CHARS, ACCESS_CHARS, HEX_CHARS = 12, 18, 16
RANDOM = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
#: Log-likelihood ratio per character from which a string counts as random, and characters it must differ in.
RANDOM_RATIO = 1.5
DISTINCT_CHARS = 8
#: Words of the corpus that the labelled identifiers are made of.
VOCABULARY = 10_000
ALPHABETS = (
    string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)


def pattern_spans(block: TextBlock) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """(kind, first byte, end) of the pattern matches in a block, and the words long enough to hold any other secret."""
    spans = []
    whole = block.data.tobytes()
    lowered = whole.lower()
    for row in {int(np.searchsorted(block.bounds, at.start(), side="right")) - 1
                for at in re.finditer(b"|".join(KEYWORDS), lowered)}:
        start = int(block.bounds[row])
        text = whole[start:int(block.bounds[row + 1])].decode("latin-1")  # one character a byte; the pattern is ASCII
        spans += [(0, start + m.start(), start + m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= VALUE_CHARS]
    long = np.flatnonzero(block.word_end - block.word_start >= HEX_CHARS)
    for start, end in zip(block.word_start[long].tolist(), block.word_end[long].tolist(), strict=True):
        word = whole[start:end]
        spans += [(1, start + m.start(), start + m.end()) for m in ACCESS.finditer(word) if m.end() - m.start() >= ACCESS_CHARS]
        spans += [(2, start + m.start(), start + m.end()) for m in HEX.finditer(word)]
    return spans, long


def frequent_words(docs: DataFrame) -> list[str]:
    """The VOCABULARY most frequent words of all texts that occur three times or more, most frequent first.

    Words are plain letters, in lower case, with no part of an encoded string around them.
    """
    pieces = docs.select(F.explode(F.split("text", "[^A-Za-z0-9+/_=-]+")).alias("word")).where(F.col("word").rlike("^[A-Za-z][a-z]+$"))
    counted = pieces.groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("n")).where("n >= 3")
    # stored first: collecting the limit itself would send the driver that many words from every partition
    return [r["word"] for r in stored(counted.orderBy(F.desc("n"), "word").limit(VOCABULARY)).collect()]


def labelled_samples(words: list[str], seed: int = 0) -> tuple[list[str], list[str]]:
    """Ordinary identifiers made of the given words, and as many random strings.

    Identifiers are written in the usual ways, some with numbers, and each word also stands by itself. Random strings
    are drawn from the alphabets of common encodings.
    """
    rng = random.Random(seed)
    ordinary, encoded = [], []
    for word in words:
        parts = [word, *rng.choices(words, k=rng.randint(1, 3))]
        number = rng.choice(["", str(rng.randrange(100)), f"{rng.randrange(1990, 2040)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
                             str(rng.randrange(10 ** 12))])
        capital = [part.capitalize() for part in parts]
        ordinary += [word, capital[0], rng.choice([
            "_".join([*parts, number]), "-".join([*parts, number]), "/".join([*parts, number]), "_".join([*parts, number]).upper(),
            word + "".join(capital[1:]) + number, "".join(capital) + number, "=".join([word, number]), "".join(parts)])]
        encoded.append("".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(16, 64))))
    return ordinary, encoded


def train(samples: tuple[list[str], list[str]]) -> np.ndarray:
    """Log-likelihood ratio of each character pair: Markov model of random strings over that of ordinary identifiers.

    Pairs that a class never shows count half. Without samples no string looks random.
    """
    models = []
    for strings in samples:
        data = np.frombuffer("\n".join(strings).encode(), np.uint8).astype(np.int64)
        inside = (data[:-1] != 10) & (data[1:] != 10)
        counts = np.bincount((data[:-1] << 8 | data[1:])[inside], minlength=65536).reshape(256, 256) + 0.5
        models.append(np.log(counts / counts.sum(axis=1, keepdims=True)))
    return models[1] - models[0]


def secret_model(docs: DataFrame) -> np.ndarray:
    """The ratios that `scan_secrets` needs, trained on identifiers made of the corpus' own words."""
    return train(labelled_samples(frequent_words(docs)))


def random_spans(block: TextBlock, long: np.ndarray, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """Strings of encoded characters in the given words whose mean ratio reaches RANDOM_RATIO."""
    if not len(long):
        return []
    sums = np.concatenate(([0.0, 0.0], np.cumsum(ratios[block.data[:-1], block.data[1:]])))
    spans, whole = [], block.data.tobytes()
    starts, ends = block.word_start[long], block.word_end[long]
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        for m in RANDOM.finditer(whole, start, end):
            a, b = m.span()
            joined = a > start and whole[a - 1] > 127 or b < end and whole[b] > 127  # part of a longer word
            if not joined and sums[b] - sums[a + 1] >= RANDOM_RATIO * (b - a - 1) and len(set(m[0])) >= DISTINCT_CHARS:
                spans.append((3, a, b))
    return spans


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted((s, k, e) for k, s, e in spans))


def scan_secrets(docs: DataFrame, ratios: np.ndarray, redacted: bool = False) -> DataFrame:
    """One row per document: doc_id, counts and spans of secrets, and with `redacted` the text without them.

    Spans are `kind:start:end` in code points, end exclusive. Pattern matches always count; a random-looking
    string is added where no pattern match overlaps it. Null and empty texts have no spans. Rows are judged one
    by one, so repeated rows repeat. `redacted` returns the input columns with each secret in `text` replaced
    by `[secret]` and `n_chars`, where present, adjusted; null texts stay null.
    """
    given = docs if redacted else docs.select("doc_id", "text")
    schema = given.schema if redacted else (
        "doc_id {}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
        .format(docs.schema["doc_id"].dataType.simpleString()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            base, long = pattern_spans(block)
            base.sort(key=lambda s: s[1])
            taken = np.zeros(len(block.data) + 1, bool)
            for _, start, end in base:
                taken[start:end] = True
            extra = [s for s in random_spans(block, long, ratios) if not taken[s[1]:s[2]].any()]
            points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            first = block.bounds[:-1]
            found: list[tuple[list, list]] = [([], []) for _ in range(block.rows)]
            for kind, start, end in [*base, *extra]:
                row = int(np.searchsorted(block.bounds, start, side="right")) - 1
                zero = points[first[row]]
                found[row][kind == 3].append((kind, int(points[start] - zero), int(points[end] - zero)))
            if redacted:
                yield _redact(part, found)
                continue
            kinds = [[sum(k == kind for k, _, _ in b) for b, _ in found] for kind in range(3)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), *(pa.array(k, pa.int64()) for k in kinds),
                pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b, _ in found], pa.string()),
                pa.array([listed(b + more) for b, more in found], pa.string()),
                pa.array([len(more) for _, more in found], pa.int64()),
            ], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return given.mapInArrow(scan, schema)


def _redact(part: pa.RecordBatch, found: list[tuple[list, list]]) -> pa.RecordBatch:
    texts = part.column("text").to_pylist()
    for row, (base, more) in enumerate(found):
        end_of_last, pieces = 0, []
        for _, start, end in sorted(base + more, key=lambda s: (s[1], s[2])):
            if start >= end_of_last:
                pieces += [texts[row][end_of_last:start], "[secret]"]
            end_of_last = max(end_of_last, end)
        if pieces:
            texts[row] = "".join(pieces) + texts[row][end_of_last:]
    columns = {name: part.column(name) for name in part.schema.names}
    changed = pa.array([bool(b or m) for b, m in found])
    columns["text"] = pa.array(texts, part.column("text").type)
    if "n_chars" in columns and pa.types.is_integer(columns["n_chars"].type):
        lengths = pc.utf8_length(columns["text"]).cast(columns["n_chars"].type)
        columns["n_chars"] = pc.if_else(changed, lengths, columns["n_chars"])
    return pa.RecordBatch.from_pydict(columns)
