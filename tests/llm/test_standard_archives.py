"""Archives of other writers: descriptive records, UUIDs as ids, missing headers; and shuffles of tables with any column names."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from clickback.llm import sharding, warc


def member(fields: dict[str, str], block: bytes) -> bytes:
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


def test_archive_of_another_writer_is_read_through(spark, scratch):
    page = b"<p>made-up page</p>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    ids = [f"<urn:uuid:0000000{n}-0000-4000-8000-000000000000>" for n in range(5)]
    records = [
        member({"WARC-Type": "warcinfo", "WARC-Record-ID": ids[0], "Content-Type": "application/warc-fields"}, b"software: made up\r\n"),
        member({"WARC-Type": "request", "WARC-Record-ID": ids[1], "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n"),
        member({"WARC-Type": "response", "WARC-Record-ID": ids[2], "WARC-Target-URI": "http://a", "Content-Type": "application/http; msgtype=response",
                "WARC-Payload-Digest": f"sha256:{hashlib.sha256(page).hexdigest()}"}, http + page),
        member({"WARC-Type": "revisit", "WARC-Record-ID": ids[3], "WARC-Refers-To": ids[2], "Content-Type": "application/http; msgtype=response"}, http),
        member({"WARC-Type": "resource", "WARC-Record-ID": ids[4], "Content-Type": "text/plain"}, b"a\r\n\r\nb"),
    ]
    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/other.warc.gz", "wb") as out:
        out.write(b"".join(records))
    found = warc.read_archives(spark.createDataFrame([(f"{folder}/other.warc.gz",)], "path string"), folder).collect()
    assert [(r["record_type"], r["record_id"], r["page_id"]) for r in found] == [
        (kind, i, None) for kind, i in zip(("warcinfo", "request", "response", "revisit", "resource"), ids, strict=True)]
    assert [r["payload"] and bytes(r["payload"]) for r in found] == [b"software: made up\r\n", b"", page, None, b"a\r\n\r\nb"]
    assert (found[2]["url"], found[2]["payload_bytes"], found[3]["refers_to_id"], found[3]["payload_bytes"]) == ("http://a", len(page), ids[2], None)


def test_wrong_payload_digest_is_an_error():
    fields = {"WARC-Type": "resource", "Content-Type": "text/plain", "WARC-Payload-Digest": "sha1:" + "A" * 32}
    with pytest.raises(ValueError, match="payload"):
        warc.parsed(gzip.decompress(member(fields, b"text")))


def test_shuffle_keeps_columns_of_any_name(spark):
    names = ["doc_id", "_tie", "_part", "_place", "_count", "_offset", "_position", "place", "part", "row", "a.b"]
    rows = spark.createDataFrame([tuple(range(n, n + len(names))) for n in range(20)], names)
    placed = sharding.shuffle_into_shards(rows, 3, ["doc_id"])
    assert placed.columns == [*names, "row_number", "shard", "slot"]
    assert sorted(tuple(r)[:len(names)] for r in placed.collect()) == sorted(tuple(r) for r in rows.collect())


def test_written_archives_have_one_gzip_member_per_record(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "<p>made up</p>"), (2, "http://b", "")], "page_id long, url string, html string").coalesce(1)
    for row in warc.write_archives(pages, scratch).collect():
        with open(row["path"], "rb") as file:
            assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")
