"""Web archives (WARC 1.1): write pages as response and revisit records, and read them back in chunks.

Each task writes one archive of separately compressed records. Reading
streams an archive and turns every payload into rows of one record id and
ascending chunk numbers. A chunk carries the size and the digest of the
payload so far, so the last one holds those of the whole payload, and no
task ever holds a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.common import read_table, rows_in_slices, store, utf8
from dealerlake.operators.relational import join_splitting_hot_keys
from dealerlake.runtime import work_dir

CHUNK_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_COLUMNS = "record_uri string, record_id long, url string, record_type string, refers_to long, chunk int, is_last boolean, payload_bytes long, payload_digest string, data binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def base32_sha1(digest) -> str:
    """A SHA-1 state as archives write it."""
    return base64.b32encode(digest.digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """One compressed record in parts: the HTTP headers and, unless the payload is in ``refers_to``, the payload.

    The payload is compressed slice by slice, so no second copy of a large one is held.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = memoryview(payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    head += [f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url)}"] if url is not None else []
    head += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to is not None else []
    member = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)  # one gzip stream
    yield member.compress("\r\n".join([*head, f"Content-Length: {len(http) + len(body)}", "", ""]).encode() + http)
    for at in range(0, len(body), CHUNK_BYTES):
        yield member.compress(body[at : at + CHUNK_BYTES])
    yield member.compress(b"\r\n\r\n") + member.flush()


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` for each page whose payload a page with a smaller id has too."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([hashlib.sha1(t or b"").digest() for t in utf8(batch.column(1))], pa.binary())], ["page_id", "digest"])

    found = store(pages.select("page_id", "html").mapInArrow(digests, "page_id long, digest binary"), "payload-digests")
    first = found.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_splitting_hot_keys(found, first, ["digest"]).where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as compressed archives into ``folder``; returns the ``archive`` paths.

    A null html is an empty payload. Of pages with equal payloads the one with the smallest id becomes the
    response and the others revisit it. A task that is run again writes a file of its own, and only files of
    finished tasks are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(name, compression=None) as out:
            out.write(gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:page:>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Length: 0\r\n\r\n\r\n\r\n", mtime=0))
            for batch in rows_in_slices(batches, 16):
                for page, url, html, refers_to in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), batch.column(3).to_pylist(), strict=True):
                    payload = html or b""
                    for part in record(page, url, payload, base32_sha1(hashlib.sha1(payload)), refers_to):
                        out.write(part)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name.rsplit('/', 1)[1]}"])], ["archive"])

    described = pages.select("page_id", "url", "html").join(repeated_payloads(pages), "page_id", "left")
    return store(described.mapInArrow(write, "archive string"), "archive-list")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(uri: str | None) -> int | None:
    """The page of a record id that ``write_archives`` made; None for those of other archives."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def record_chunks(stream: io.BufferedReader, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    """The rows of ``read_archives`` for one uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = _fields(stream)
        left = int(head["content-length"])
        if head["warc-type"] not in ("response", "revisit"):
            while left and (skipped := stream.read(min(left, chunk_bytes))):
                left -= len(skipped)
            continue
        at = {"record_uri": head["warc-record-id"].strip("<>"), "record_id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to"))}
        http = b""
        while head.get("content-type", "").startswith("application/http") and not http.endswith(b"\r\n\r\n") and len(http) < left:
            if not (line := stream.readline(left - len(http))):
                raise EOFError(f"the archive ends inside the headers of record {at['record_uri']}")
            http += line
        left -= len(http)
        if at["record_type"] == "revisit":
            size = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
            digest = head.get("warc-payload-digest")
            yield at | {"chunk": 0, "is_last": True, "payload_bytes": size and int(size[1]), "payload_digest": digest and digest.removeprefix("sha1:"), "data": None}
            stream.read(left)
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends inside record {at['record_uri']}")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield at | {"chunk": chunk, "is_last": not left, "payload_bytes": size, "payload_digest": base32_sha1(digest), "data": data if with_data else None}
            chunk += 1


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Records of the archives named in column ``archive``, one row for each chunk of a payload.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the chunk. A revisit is one row
    with those of the payload it refers to, null where the archive doesn't say. ``data`` is null unless ``with_data``.
    ``record_uri`` identifies a record; ``record_id`` and ``refers_to`` are the pages of archives written here.
    An archive that ends inside a record fails the job.
    """
    schema = archives.sparkSession.createDataFrame([], CHUNK_COLUMNS).schema
    names = schema.names
    types = pa.schema([("record_uri", pa.string()), ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                folder, name = archive.rsplit("/", 1)
                system, path = open_folder(folder)
                waiting, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw:
                    for row in record_chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw)), chunk_bytes, with_data):
                        waiting.append(row)
                        held += 200 + len(row["data"] or b"")
                        if held > 8 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(waiting, types)
                            waiting, held = [], 0
                if waiting:
                    yield pa.RecordBatch.from_pylist(waiting, types)

    return archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(read, schema).select(*names)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives under the shared checkpoint folder, read them back, and describe each page's record."""
    archives = write_archives(read_table(spark, folder, "pages"), work_dir(spark, "archives"))
    last = read_archives(archives, with_data=False).where("is_last")
    return last.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
