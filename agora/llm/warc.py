"""WARC archives: writing, reading, and joining records that were cut into segments.

Archives are gzip files with one member per record.  A record longer than the
segment size is cut: the first segment keeps the record's type, and the
others are ``continuation`` records that name its id and their number.  The
last one gives the total length.  Segments may lie in different archives.

Reading streams each archive in one task.  Whole records are decoded at once;
segments alone are shuffled, by the id of the record they belong to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.joins import join_hot
from agora.functions.lineage import work_folder
from agora.llm.files import NewFile, locate
from agora.llm.text import slices

SEGMENT_BYTES = 32 << 10
ARCHIVE_BYTES = 64 << 20
CHUNK_BYTES = 8 << 10

RECORDS = "record_id string, record_type string, target_uri string, refers_to string, digest string, segment int, total_length long, block binary"
PAYLOADS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, state string"

# Columns are passed by position, in the order of RECORDS and PAYLOADS.
_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
_PAYLOADS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("state", pa.string())])


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        if end < 0:
            raise ValueError("chunk without a size")
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("chunk is cut off")
        parts.append(body[end + 2 : at])
        at += 2


def write_archives(captures: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``captures`` (record_key, target_uri, payload, refers_to); returns the archives' URIs.

    A row that refers to another becomes a ``revisit`` without a body, any other
    a ``response``.  A row that refers to itself is one that others refer to;
    its record id follows from its key and payload, so that they can name it.
    A null payload is written as an empty one.  All records bear the time at
    which this function was called.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(row: dict) -> Iterator[bytes]:
        payload = row["payload"] or b""
        sha1 = hashlib.sha1(payload)
        shared_id = f"<urn:key:{row['refers_to']}:{sha1.hexdigest()}>"
        is_shared = row["refers_to"] is not None and row["refers_to"] == row["record_key"]
        record_id = shared_id if is_shared else f"<urn:key:{row['record_key']}:{uuid.uuid4()}>"
        uri = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["target_uri"] or "") or None
        digest = "sha1:" + base64.b32encode(sha1.digest()).decode()
        common = {"WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
        if row["refers_to"] is not None and not is_shared:
            head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
            yield _record({"WARC-Type": "revisit", "WARC-Refers-To": shared_id, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common}, head)
            return
        block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
        if len(block) <= segment_bytes:
            yield _record({"WARC-Type": "response", **common}, block)
            return
        yield _record({"WARC-Type": "response", "WARC-Segment-Number": 1, **common}, block[:segment_bytes])
        starts = range(segment_bytes, len(block), segment_bytes)
        for number, start in enumerate(starts, 2):
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number}
            if start == starts[-1]:
                fields["WARC-Segment-Total-Length"] = len(block)
            yield _record(fields, block[start : start + segment_bytes])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                file = file or NewFile(folder, f"archive-{TaskContext.get().partitionId():06d}", ".warc.gz")
                for record in records(row):
                    file.write(gzip.compress(record, 1))
                if file.size >= archive_bytes:
                    file.close()
                    yield pa.record_batch({"uri": [file.uri]})
                    file = None
        if file:
            file.close()
            yield pa.record_batch({"uri": [file.uri]})

    rows = captures.select(F.col("record_key").cast("string"), F.col("target_uri").cast("string"), F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    listed = f"{folder.rstrip('/')}/_archives"
    rows.mapInArrow(write, "uri string").write.parquet(listed)
    return captures.sparkSession.read.parquet(listed)


def _read(uri: str) -> Iterator[dict]:
    """The records of one archive, in order."""
    system, path = locate(uri)
    with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
        while line := source.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{uri}: no WARC record at {line[:40]!r}")
            fields = {}
            while (line := source.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            block = source.read(int(fields["content-length"]))
            number = fields.get("warc-segment-number")
            yield {
                "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"), "digest": fields.get("warc-payload-digest"), "segment": int(number) if number else None,
                "total_length": int(fields.get("warc-segment-total-length", 0)) or None, "block": block,
            }


def read_records(archives: DataFrame, segmented: bool) -> DataFrame:
    """The records of ``archives`` (uri) that are segments, or those that are whole.

    ``record_id`` of a segment is the id of the record that it belongs to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("uri").to_pylist():
                held, size = [], 0
                for row in _read(uri):
                    if (row["segment"] is not None) == segmented:
                        held.append(row)
                        size += len(row["block"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=_RECORDS)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=_RECORDS)

    return archives.select("uri").mapInArrow(read, RECORDS)


def read_payloads(archives: DataFrame) -> DataFrame:
    """One row per response or revisit, with its payload decoded and its segments joined.

    ``state`` is ``complete``, or says what is wrong: ``segment missing``,
    ``wrong length``, ``broken framing`` or ``wrong digest``; the payload is
    then null.  A revisit has no payload of its own; its length and digest are
    those that its record states.
    """
    parts = read_records(archives, segmented=True)
    head = F.struct("record_type", "target_uri", "refers_to", "digest")
    joined = parts.groupBy("record_id").agg(
        F.min_by(head, "segment").alias("head"), F.max("total_length").alias("total_length"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("segments"),
    ).select("record_id", "head.*", "total_length", "segments.segment", F.col("segments.block").alias("blocks"))
    one = F.array(F.lit(1))
    whole = read_records(archives, segmented=False).select("record_id", "record_type", "target_uri", "refers_to", "digest", "total_length", one.alias("segment"), F.array("block").alias("blocks"))

    def decode(row: dict) -> dict:
        block, numbers = b"".join(row["blocks"]), row["segment"]
        declared = row["digest"] or ""
        digest = base64.b32decode(declared[5:]).hex() if declared.startswith("sha1:") else None
        out = {k: row[k] for k in ("record_id", "record_type", "target_uri", "refers_to")} | {"payload_digest": digest, "payload_bytes": None, "payload": None}
        if numbers != list(range(1, len(numbers) + 1)) or (len(numbers) > 1 and row["total_length"] is None):
            return out | {"state": "segment missing"}
        if row["total_length"] not in (None, len(block)):
            return out | {"state": "wrong length"}
        http, _, body = block.partition(b"\r\n\r\n")
        if row["record_type"] == "revisit":
            length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
            return out | {"payload_bytes": int(length[1]) if length else None, "state": "complete"}
        try:
            payload = dechunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", http) else body
        except ValueError:
            return out | {"state": "broken framing"}
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            return out | {"state": "wrong digest"}
        return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found, "state": "complete"}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pylist([decode(r) for r in batch.slice(start, 500).to_pylist()], schema=_PAYLOADS)

    return whole.unionByName(joined).where(F.col("record_type").isin("response", "revisit", "continuation")).mapInArrow(decoded, PAYLOADS)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Captures of ``pages`` (page_id, url, html) in which equal payloads are stored once.

    Among equal payloads of ``least_bytes`` or more, the row with the largest
    page_id keeps its payload and the others refer to it.  If several rows have
    this page_id, it does not tell which one is meant, so all rows keep theirs.
    Rows with a null page_id never refer to another.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digest = F.sha1("payload")
    groups = rows.where(F.octet_length("payload") >= least_bytes).where("page_id is not null").groupBy(digest.alias("digest"), "page_id").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.groupBy("digest").agg(F.max(F.struct("page_id", "n")).alias("first"), F.sum("n").alias("n")).where("n > 1 and first.n = 1").select("digest", "first.page_id")
    # Many pages may have the same payload, such as an error page.
    joined = join_hot(rows.withColumn("digest", digest), groups.withColumnRenamed("page_id", "first"), "digest", "page_id", "left")
    refers = F.when(F.col("page_id").isNotNull(), F.col("first"))
    return joined.select(F.col("page_id").alias("record_key"), F.col("url").alias("target_uri"), "payload", refers.alias("refers_to"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder, and list every record as it reads back."""
    archives = write_archives(with_revisits(pages), work_folder(pages.sparkSession, "warc"))
    key = r"<urn:key:(-?\d+)"
    found = lambda c: F.nullif(F.regexp_extract(F.coalesce(F.col(c), F.lit("")), key, 1), F.lit("")).cast("long")
    return read_payloads(archives).select(found("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", found("refers_to").alias("refers_to"), "state")
