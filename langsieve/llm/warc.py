"""WARC archives written from, and read into, chunked record tables.

A payload of any size moves as rows of (record, chunk number, bytes), so no
Python process ever holds a whole record: the writer compresses chunk after
chunk, and the reader hands out chunks as it decompresses them, each with the
digest of everything read so far. A payload that an earlier record already
holds is written as a ``revisit`` of that record, without its bytes.

Archives follow WARC 1.1: one gzip member per record, ``response`` records as
HTTP messages. They are written and read through pyarrow file systems, so the
folder may be any store that pyarrow and all executors reach. Every task
attempt writes a file of its own, and only the files of successful attempts
are listed in the manifest that the writer returns.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langsieve.operators.joins import split_hot_join
from langsieve.session import written

CHUNK_BYTES = 64 * 1024
GZIP_LEVEL = 3
MIN_REVISIT_BYTES = 100
RECORD_URN = "urn:langsieve:record:"

MANIFEST_SCHEMA = "path string, n_records long"
CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, chunk_no long, data binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean"
)
_CHUNK_ARROW = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("chunk_no", pa.int64()),
        ("data", pa.binary()),
        ("bytes_so_far", pa.int64()),
        ("digest_so_far", pa.string()),
        ("is_last", pa.bool_()),
    ]
)


def _pieces(payload: Column, chunk_bytes: int) -> Column:
    """A payload's chunks in order; an empty payload has one empty chunk."""
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(payload) / chunk_bytes) - 1)
    return F.transform(
        F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(payload, i * chunk_bytes + 1, F.lit(chunk_bytes))
    )


def payload_digests(rows: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """SHA-256 of every payload, taken chunk after chunk: record_id, payload_bytes, quick, payload_digest."""
    keys = ["record_id", "payload_bytes", "quick"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far, left = None, 0
        for batch in batches:
            data, ends, digests = batch.column("data"), [], []
            for i, size in enumerate(batch.column("payload_bytes").to_pylist()):
                if so_far is None:
                    so_far, left = hashlib.sha256(), size
                piece = data[i].as_buffer()
                so_far.update(piece)
                left -= len(piece)
                if left == 0:
                    ends.append(i)
                    digests.append(so_far.hexdigest())
                    so_far = None
            done = batch.select(keys).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*done.columns, pa.array(digests, pa.string())], [*keys, "payload_digest"])

    id_type = rows.schema["record_id"].dataType.simpleString()
    chunks = rows.select(*keys, F.explode(_pieces(F.col("payload"), chunk_bytes)).alias("data"))
    return chunks.mapInArrow(digest, f"record_id {id_type}, payload_bytes long, quick long, payload_digest string")


def with_record_types(payloads: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Decide which records carry their payload and which revisit another one.

    ``payloads`` has record_id (any ordered type), target_uri and payload
    (binary; null counts as empty). Adds payload_bytes, payload_digest (bare
    SHA-256), record_type and refers_to. Of records with equal payloads of at
    least ``min_bytes`` bytes, those with the smallest id are responses and the
    others refer to it. Rows that repeat an id keep their own record each; rows
    without an id are always responses.
    """
    body = F.coalesce("payload", F.lit(b""))
    rows = payloads.select(
        "record_id", "target_uri", body.alias("payload"), F.octet_length(body).cast("long").alias("payload_bytes")
    ).withColumn("quick", F.xxhash64("payload"))

    # One narrow row per record holds its digest and finds the revisits. Written
    # out, their size is known, and payloads are shuffled only if they are too
    # many to broadcast.
    keys = written(payload_digests(rows), "payload-digests")
    long_enough = keys.where(F.col("payload_bytes") >= min_bytes)
    firsts = (
        long_enough.groupBy("payload_digest")
        .agg(F.min("record_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    revisits = (
        split_hot_join(long_enough, firsts, "payload_digest", "n")
        .where(F.col("record_id") > F.col("refers_to"))
        .select("record_id", "payload_digest", "refers_to")
        .distinct()
    )
    described = keys.distinct().join(revisits, ["record_id", "payload_digest"], "left").select(
        F.col("record_id").alias("of_id"), F.col("payload_bytes").alias("of_bytes"), F.col("quick").alias("of_quick"),
        "payload_digest", "refers_to",
    )
    same = (
        F.col("record_id").eqNullSafe(F.col("of_id"))
        & (F.col("quick") == F.col("of_quick"))
        & (F.col("payload_bytes") == F.col("of_bytes"))
    )
    return (
        rows.join(written(described, "described-records"), same, "left")
        .drop("of_id", "of_bytes", "of_quick")
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
    )


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut payloads into numbered chunks; revisits and empty payloads get one empty chunk.

    The chunks of a record stay next to each other and in order, since one row
    makes them all.
    """
    sent = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(
        F.col("record_id").cast("string").alias("record_id"),
        "record_type",
        F.col("refers_to").cast("string").alias("refers_to"),
        "target_uri",
        "payload_bytes",
        "payload_digest",
        F.posexplode(_pieces(sent, chunk_bytes)).alias("chunk_no", "data"),
    )


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def _urn(record_id: str | None) -> str:
    return f"<{RECORD_URN}{quote(record_id, safe='') if record_id is not None else ''}>"


def _record_id(urn: str | None) -> str | None:
    from urllib.parse import unquote

    name = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return unquote(name) or None


def _headers(row: dict, date: str) -> bytes:
    """WARC header block and, for responses, the HTTP header block that opens the content."""
    revisit = row["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += b"" if revisit else b"Content-Length: %d\r\n" % row["payload_bytes"]
    http += b"\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: {_urn(row['record_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_urn(row['refers_to'])}",
            f"X-Payload-Length: {row['payload_bytes']}",
        ]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files, one per partition; return their manifest.

    Chunks of a record must be adjacent and in order within a partition, as
    ``to_chunks`` leaves them. A payload whose bytes do not match its declared
    length and digest fails the job.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        path, out, n, member, row = f"{base}/{uuid.uuid4().hex}.warc.gz", None, 0, None, None
        missing, digest = 0, None

        def close_record() -> None:
            if missing:
                raise ValueError(f"payload of record {row['record_id']} is not as long as declared")
            if row["record_type"] != "revisit" and digest.hexdigest() != row["payload_digest"]:
                raise ValueError(f"payload of record {row['record_id']} does not match its digest")
            out.write(member.compress(b"\r\n\r\n") + member.flush())

        for batch in batches:
            names = [c for c in batch.schema.names if c != "data"]
            data = batch.column("data")
            for i, head in enumerate(batch.select(names).to_pylist()):
                if head["chunk_no"] == 0:
                    out = out or store.open_output_stream(path, compression=None)
                    if member:
                        close_record()
                    row, n, digest = head, n + 1, hashlib.sha256()
                    missing = 0 if head["record_type"] == "revisit" else head["payload_bytes"]
                    member = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
                    out.write(member.compress(_headers(row, date)))
                piece = data[i].as_buffer()
                missing -= len(piece)
                digest.update(piece)
                out.write(member.compress(piece))
        if out:
            close_record()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([n], pa.int64())})

    return written(chunks.mapInArrow(write, MANIFEST_SCHEMA), "warc-manifest")


def _read_headers(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_archives(manifest: DataFrame, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives a manifest lists as a chunk table, one task per few files.

    Every row carries the length and SHA-256 of the payload up to and including
    its chunk, so the row with ``is_last`` describes the whole payload. A
    revisit has one empty chunk with the length and digest that it declares.
    ``with_data=False`` leaves ``data`` null for readers that need only digests.
    """

    def rows(path: str) -> Iterator[tuple]:
        store, _ = _store(folder)
        with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue  # the blank lines that end a record
                warc = _read_headers(stream)
                left = int(warc["content-length"])
                is_http = warc.get("content-type", "").startswith("application/http")
                while is_http and left > 0:
                    line = stream.readline()
                    left -= len(line)
                    if line in (b"\r\n", b"\n"):
                        break
                kind, refers = warc["warc-type"], _record_id(warc.get("warc-refers-to"))
                head = (_record_id(warc["warc-record-id"]), kind, refers, warc.get("warc-target-uri"))
                if kind == "revisit":
                    stream.read(left)
                    yield *head, 0, b"", int(warc["x-payload-length"]), warc["warc-payload-digest"].removeprefix("sha256:"), True
                    continue
                digest, done, number = hashlib.sha256(), 0, 0
                while True:
                    data = stream.read(min(chunk_bytes, left - done))
                    digest.update(data)
                    done += len(data)
                    if not data and done < left:
                        raise EOFError(f"{path} ends within record {head[0]}")
                    yield *head, number, data if with_data else None, done, digest.hexdigest(), done == left
                    number += 1
                    if done == left:
                        break

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in rows(path):
                    held.append(row)
                    size += len(row[5] or b"") + 200
                    if size > 4_000_000:
                        yield _batch(held)
                        held, size = [], 0
        if held:
            yield _batch(held)

    n_files = max(1, manifest.count())
    return manifest.select("path").repartition(n_files).mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _CHUNK_ARROW, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=_CHUNK_ARROW)
