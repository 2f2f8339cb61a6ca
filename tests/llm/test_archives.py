"""Web archives: written pages read back whole, chunk by chunk. All pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import tracemalloc
from collections import defaultdict

import pytest

from dealerlake.llm.warc import read_archives, record, record_chunks, write_archives
from dealerlake.runtime import work_dir


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_survive_the_round_trip(spark):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(5, "http://a/", "same"), (3, "http://b/", "same"), (9, None, "same"), (4, "http://c/\nx", long), (6, "http://d/", None), (7, "http://e/", ""), (8, "http://f/", "\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, refers_to string")
    archives = write_archives(df, work_dir(spark, "test-archives"))
    chunks = defaultdict(list)
    for r in read_archives(archives, chunk_bytes=1000).collect():
        chunks[r["record_id"]].append(r)
    assert sorted(chunks) == sorted(p[0] for p in pages)
    for page, url, html in pages:
        rows, payload = sorted(chunks[page], key=lambda r: r["chunk"]), (html or "").encode()
        last = rows[-1]
        assert [r["is_last"] for r in rows] == [False] * (len(rows) - 1) + [True]
        assert (last["payload_bytes"], last["payload_digest"]) == (len(payload), sha1(payload))
        assert last["url"] == (url and url.replace("\n", " "))
        if last["record_type"] == "response":
            assert b"".join(r["data"] for r in rows) == payload and all(len(r["data"]) <= 1000 for r in rows)
            size = 0
            for r in rows:
                size += len(r["data"])
                assert r["payload_digest"] == sha1(payload[:size])
    assert {p: c[0]["refers_to"] for p, c in chunks.items()} == {3: None, 5: 3, 9: 3, 4: None, 6: None, 7: 6, 8: None}
    assert read_archives(write_archives(df.limit(0), work_dir(spark, "test-archives"))).count() == 0


def test_a_large_page_is_written_without_copies():
    payload = os.urandom(1 << 20) * 32
    tracemalloc.start()
    size = sum(len(part) for part in record(1, "http://a.example/", payload, "", None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size > len(payload) // 2
    assert peak < 8 << 20


def other_archive() -> bytes:
    """Records as other tools write them; made up for the test."""
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    record = lambda kind, name, content, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nContent-Type: {content}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    return (
        record("request", "urn:uuid:1", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n")
        + record("response", "urn:uuid:2f", "application/http; msgtype=response", http + b"payload")
        + record("revisit", "urn:uuid:3", "application/http; msgtype=response", http)
        + record("response", "urn:uuid:4", "text/dns", b"20240101 a.example")
    )


def test_archives_of_other_tools_are_read():
    rows = list(record_chunks(io.BufferedReader(io.BytesIO(other_archive())), 1000, True))
    assert [(r["record_uri"], r["record_id"], r["payload_bytes"], r["data"]) for r in rows] == [
        ("urn:uuid:2f", None, 7, b"payload"),
        ("urn:uuid:3", None, None, None),
        ("urn:uuid:4", None, 18, b"20240101 a.example"),
    ]


def test_an_archive_cut_off_inside_a_record_is_an_error():
    whole = other_archive()
    for end in (whole.index(b"Server"), whole.index(b"payload") + 3):
        with pytest.raises(EOFError):
            list(record_chunks(io.BufferedReader(io.BytesIO(whole[:end])), 1000, True))
