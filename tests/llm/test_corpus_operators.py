"""Corpus operators against brute-force versions on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickback.llm import (
    decontamination, licenses, line_quality, packing, repeats, secret_scan, sharding, shingle_join, suffix_array, warc,
)
from clickback.llm.components import connected_components
from clickback.llm.textblocks import TextBlock

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{i}" for i in range(400)] + ["été", "Über", "naïve"]
# Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, kept string, sequence_id int, set long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, odd white space, null, empty and repeated rows."""
    rng = random.Random(5)
    base = sentence(rng, 300).split()
    texts = [sentence(rng, rng.randint(1, 200)) for _ in range(40)]
    for _ in range(12):
        copy = base[:]
        copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    passage = sentence(rng, 60)
    texts += [f"{sentence(rng, 40)}\n{passage} {sentence(rng, 30)}" for _ in range(6)]
    texts += [texts[0], texts[0], None, "", "  \n", "one", "one two", "a " * 300, "x" * 5000, " lead  and\x1ctrail   ", None]
    return [(i, t, None, None, None) for i, t in enumerate(texts)] + [(3, texts[3], None, None, None)] * 2 + [(None, "one two", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def units(text: str | None, words: bool):
    data = (text or "").encode()
    return data.split() if words else [data[i:i + 1] for i in range(len(data))]


@pytest.mark.parametrize(("unit", "width"), [(repeats.WORDS, 35), (repeats.BYTES, 200)])
@pytest.mark.parametrize("crowd", [2_000, 1])
def test_repeats_match_counting_all_windows(docs, nothing, rows, unit, width, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "SHARED_SEGMENTS", crowd)
    split = [(row[0], units(row[1], unit.words)) for row in rows]
    counts = Counter(tuple(s[i:i + width]) for _, s in split for i in range(len(s) - width + 1))
    want = []
    for name, s in split:
        gone = {j for i in range(len(s) - width + 1) if counts[tuple(s[i:i + width])] > 1 for j in range(i, i + width)}
        kept = (b" " if unit.words else b"").join(x for i, x in enumerate(s) if i not in gone)
        want.append((name, len(s), len(gone), sum(i - 1 not in gone for i in gone), kept))
    got = repeats.without_repeats(docs, unit, width)
    found = [(r["doc_id"], r["n_symbols"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert repeats.without_repeats(nothing, unit, width).count() == 0


@pytest.mark.parametrize("limit", [0, 1024])
def test_suffix_array_sorts_suffixes(limit, monkeypatch):
    monkeypatch.setattr(suffix_array, "SMALL_ALPHABET", limit)
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(rng.integers(1, 1 + rng.integers(1, 4), rng.integers(1, 50)), 0)
        assert suffix_array.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, nothing, rows, width, percent):
    def shingles(text):
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()

    sets = [(row[0], shingles(row[1])) for row in rows]
    root = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min((sets[i][0] for i, q in enumerate(root) if q == r and sets[i][0] is not None), default=None) for r in root}
    want = [(name, len(s), smallest[root[i]] if s else name) for i, (name, s) in enumerate(sets)]
    got = [tuple(r) for r in shingle_join.near_duplicates(docs, width, percent).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert shingle_join.near_duplicates(nothing, width, percent).count() == 0


def test_one_of_each_group_keeps_columns_and_rows_without_id(docs):
    kept = shingle_join.one_of_each_group(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and ids.count(3) == 1 and ids.count(None) == 1 and 40 in ids and 41 not in ids


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "u long, v long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_packing_is_gapless_and_tight(docs, nothing, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, length = Tokenizer.from_file(path), 256
    packed = packing.pack_documents(docs, path, length, with_ids=True).collect()
    want = Counter((row[0], tuple([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])) for row in rows)
    whole, got = {}, Counter()
    for r in packed:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        whole.setdefault((r["doc_id"], r["piece"], r["start"]), []).append(r)
    for name, ids in want:
        first = (len(ids) - 1) % length + 1
        parts = [ids[:first], *(ids[i:i + length] for i in range(first, len(ids), length))]
        got[name, ids] = min(sum(tuple(r["ids"]) == part for r in whole[name, k, ids_before]) for k, (part, ids_before) in enumerate(
            zip(parts, [0, *range(first, len(ids), length)], strict=True)))
    assert got == want
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0]
        for offset, size in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= length
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in packed) // length) + 1
    assert packing.pack_documents(nothing, path, length).count() == 0


def test_shuffle_gives_equal_shards_without_gaps(docs, nothing, rows):
    placed = sharding.shuffle_into_shards(docs, 7, ["doc_id"], seed=3)
    found = placed.collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(r["row_number"] for r in found) == list(range(len(rows)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(docs.repartition(5), 7, ["doc_id"], seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert sharding.shuffle_into_shards(nothing, 7, ["doc_id"]).count() == 0


def test_archives_round_trip(spark, nothing, scratch):
    # made-up pages: repeated, empty and null payloads, a page without an id, a long one
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (5, "u v", "z" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    back = warc.read_archives(warc.write_archives(frame, scratch), scratch).collect()
    got = sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in back), key=str)
    first = {"<p>é</p>": 1, "": 3}
    want = [(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
             "response" if i == first.get(h or "", i) else "revisit", None if i == first.get(h or "", i) else first[h or ""])
            for i, _, h in pages]
    assert got == sorted(want, key=str)
    assert {bytes(r["payload"]).decode() for r in back if r["payload"] is not None} == {"<p>é</p>", "", "z" * 300_000}
    with pytest.raises(ValueError, match="digest|length"):
        warc.parsed(b"WARC/1.1\r\nContent-Length: 3\r\nWARC-Block-Digest: sha1:X\r\n\r\nabc\r\n\r\n")


def test_secret_patterns_and_redaction(spark, nothing):
    # made-up credentials
    texts = ["my Password = 'abcdefghijkl' é AKIAABCDEFGHIJKLMN", "secret: token: abcdefghijkl", None, "", "é 0123456789abcdef.",
             "plain words only"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.secret_model(frame)
    spans = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(frame, ratios).collect()}
    assert spans == {0: "assign:3:27,access:31:49", 1: "", 2: "", 3: "", 4: "hex:2:18", 5: ""}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.scan_secrets(frame, ratios, redacted=True).collect()}
    assert clean == {**dict(enumerate(texts)), 0: "my [secret]' é [secret]", 4: "é [secret]."}
    assert secret_scan.scan_secrets(nothing, ratios).count() == 0


def test_random_strings_are_told_from_words_on_held_out_samples(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    ratios = secret_scan.secret_model(docs)
    rng = random.Random(2)
    made_up = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))) for _ in range(500)]
    held_out = [w for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id % 5 = 0").collect()
                for w in (r["text"] or "").split() if len(w) >= 16 and w.isascii() and w.strip(".,!").isalpha()][:2000]

    def flagged(words):
        block = TextBlock(pa.array([" ".join(words)]))
        return len(secret_scan.random_spans(block, np.arange(len(block.word_start)), ratios))

    assert flagged(made_up) >= 0.97 * len(made_up) and flagged(held_out) <= 0.01 * len(held_out)


def test_quality_verdicts(spark, nothing):
    good = "This is an ordinary line of text about one thing.\nAnd here is another one with several more words in it."
    texts = [good, good + "\nWe use cookies. Accept all?", None, "", "too short", "home | about | news | contact | shop | search | help | terms | jobs",
             "buy now " * 50]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r["doc_id"]: r for r in line_quality.clean_documents(frame).collect()}
    assert [found[i]["kept"] for i in range(7)] == [True, True, False, False, False, False, False]
    assert found[0]["clean_text"] == found[1]["clean_text"] == good
    assert (found[6]["n_repeat_words"], found[6]["base_failed"]) == (100, True)
    assert line_quality.clean_documents(nothing).count() == 0


@pytest.mark.parametrize("text", [
    "ذهب الولد إلى المدرسة في الصباح الباكر\nثم عاد إلى البيت بعد الظهر مع أصدقائه",
    "הילד הלך לבית הספר מוקדם בבוקר\nואחר כך חזר הביתה עם החברים שלו",
    "아이는 아침 일찍 학교에 걸어서 갔다\n그리고 오후에 친구들과 함께 집으로 돌아왔다",
])
def test_scripts_without_case_are_not_capitals(spark, text):
    found = line_quality.clean_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found["kept"], found["lost_words"], found["clean_text"]) == (True, 0, text)
    assert line_quality.line_fault("BUY THIS GREAT THING NOW", line_quality.LineRules()) == "capitals"


@pytest.mark.parametrize("line", [
    "a modern design in the hall", "a dialog in the drawer", "wished to read more about the war", "and to sign in the presence of two",
    "he would log in the northern woods", "the cookie jar stood on the shelf", "cookie jar", "allow me", "JavaScript",
])
def test_prose_with_words_of_page_furniture_stays(line):
    assert line_quality.line_fault(line, line_quality.LineRules()) is None


@pytest.mark.parametrize("line", [
    "All rights reserved.", "© 2024 Example. All rights reserved.", "Sign in", "Log in or register to comment", "Read more »",
    "Privacy Policy  Terms of Use", "We use cookies. Accept all?", "Please enable JavaScript", "Subscribe to our newsletter!", "Cookie settings",
])
def test_page_furniture_is_dropped(line):
    assert line_quality.line_fault(line, line_quality.LineRules())


def test_repeated_lines_stay():
    play = "HAMLET.\nWho is there in the dark?\nGHOST.\nMark me.\nHAMLET.\nI will."
    kept, lost, repeats, _ = line_quality.clean_lines(play, line_quality.LineRules())
    assert ("\n".join(kept), lost, repeats) == (play, 0, 1)


def test_benchmark_passages_are_found_despite_changed_words(spark, nothing):
    rng = random.Random(9)
    passages = [sentence(rng, 30), sentence(rng, 20), None, "too short"]
    changed = passages[0].split()
    changed[12] = changed[25] = "other"
    texts = [f"{sentence(rng, 50)} {' '.join(changed).upper()}, {sentence(rng, 10)}", passages[1], sentence(rng, 200), None, "", "too short"]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["doc_word"]) for r in decontamination.contaminated(frame, benchmark, ["doc_id"]).collect()}
    assert found == {(0, 0, 50), (1, 1, 0)}
    assert sorted(r["doc_id"] for r in decontamination.without_contaminated(frame, benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.contaminated(nothing, benchmark, ["doc_id"]).count() == 0


def test_benchmark_passages_are_found_in_parts_and_short_ones_whole(spark):
    words = [f"p{i}" for i in range(440)]
    middle, long, short = words[:40], words[40:], ["what", "is", "the", "boiling", "point"]
    benchmark = spark.createDataFrame([(0, " ".join(middle)), (1, " ".join(long)), (2, " ".join(short)), (3, " ".join(["again"] * 5 + middle[:9]) * 5)],
                                      "item_id long, text string")
    texts = [
        ["x", *middle[:20], "added", *middle[20:]], [*middle[:20], *middle[21:]], [*middle[:19], "p1-\n9", *middle[20:]],
        ["x"] * 7 + long[100:300], ["So", "What", "is", "the", "boiling", "point?"], ["what", "is", "the", "melting", "point"],
        middle[:15], long[:12] + ["x"] * 30 + long[200:212],
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["doc_word"]) for r in decontamination.contaminated(docs, benchmark, ["doc_id"]).collect()}
    assert found == {(0, 0): (40, 1), (1, 0): (39, 0), (2, 0): (39, 0), (3, 1): (200, -93), (4, 2): (5, 1)}


def test_licenses_need_their_sentences_in_order(spark, nothing):
    grant, use = licenses.SENTENCES["bsd-grant"], licenses.SENTENCES["bsd-source"]
    binary, names = licenses.SENTENCES["bsd-binary"], licenses.SENTENCES["bsd-names"]
    texts = ["Text.\nReleased under the MIT License.\nMore text.", f"{grant}\n{use}\n{binary}\n{names}", f"{grant} {use} {binary}",
             f"{use} {grant} {binary}", None, ""]
    found = {r["doc_id"]: r["licenses"] for r in licenses.recognise_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"]}
    assert licenses.recognise_licenses(nothing).count() == 0
