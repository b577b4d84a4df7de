"""Web archives (WARC 1.1) written and read as tables of chunks.

A payload travels as rows of record id and chunk number, at most a mebibyte
each. The writer streams them into compressed records, and the reader yields
them again with the size and digest up to each chunk, so neither holds a
record whole. A payload that several pages share is stored once; the other
pages refer to it. Archives are written under names of their own and listed
in a manifest, so those of a failed or repeated task are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.tables import new_work_dir, partitions, read_table, stored

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # after which a task begins a new archive
RECORD_ID = "urn:x-record:"
CHUNKS = (
    "record_id bigint, record_type string, refers_to bigint, target_uri string, chunk int, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)


def payload_chunks(pages: DataFrame, id_column: str, uri_column: str, payload_column: str) -> DataFrame:
    """Every page's payload as chunks, with its digest and the record that holds the same payload.

    Of equal payloads the one with the largest id is stored and the others
    refer to it; their chunk is empty. A null payload is empty.
    """
    described = pages.select(
        F.col(id_column).cast("bigint").alias("record_id"),
        F.col(uri_column).cast("string").alias("target_uri"),
        F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8").alias("payload"),
    ).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("bigint").alias("size"))
    holders = described.groupBy("digest", "size").agg(F.max("record_id").alias("holder"))
    refers = F.when(~F.col("record_id").eqNullSafe(F.col("holder")), F.col("holder"))
    last = F.greatest(F.ceil(F.col("size") / CHUNK_BYTES).cast("int") - 1, F.lit(0))
    slices = F.transform(
        F.sequence(F.lit(0), last), lambda k: F.substring(F.col("payload"), k * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    )
    return (
        described.join(holders, ["digest", "size"])
        .withColumn("refers_to", refers)
        .select(
            "record_id", "target_uri", "digest", "size", "refers_to",
            F.posexplode(F.when(F.col("refers_to").isNull(), slices).otherwise(F.array(F.lit(b"")))).alias("chunk", "data"),
        )
    )


def write_archives(chunks: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write chunks as records of compressed archives in ``folder``; returns the manifest, ``archive, records``.

    The chunks of a record must follow each other. ``folder`` is any place
    that pyarrow can write to. The archives are written when the manifest is
    computed, so keep it (:func:`stored`) before reading it twice.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        archive = path = packer = None
        records = 0

        def closed() -> pa.RecordBatch:
            archive.write(packer.flush())
            archive.close()
            return pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([records], pa.int64())})

        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row] for name in batch.schema.names}
                if chunk["chunk"].as_py() == 0:
                    if archive and archive.tell() > ARCHIVE_BYTES:
                        yield closed()
                        archive = None
                    if archive is None:
                        path, records = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                        store.create_dir(base, recursive=True)
                        archive = store.open_output_stream(path, compression=None)
                    else:
                        archive.write(packer.flush())
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    archive.write(packer.compress(_head({k: v.as_py() for k, v in chunk.items() if k != "data"}, stamp)))
                    left = 0 if chunk["refers_to"].is_valid else chunk["size"].as_py()
                    records += 1
                data = chunk["data"].as_buffer()
                left -= data.size
                archive.write(packer.compress(data))
                if not left:
                    archive.write(packer.compress(b"\r\n\r\n"))
        if archive:
            yield closed()

    return chunks.mapInArrow(write, "archive string, records bigint")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _head(record: dict, date: str) -> bytes:
    """The record's header and that of the HTTP reply inside; the reply's length tells a revisit's size."""
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    revisit = record["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if record['record_id'] is None else record['record_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(record['digest'])).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(reply) + (0 if revisit else record['size'])}",
    ]
    if record["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", record["target_uri"].strip()))
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{RECORD_ID}{record['refers_to']}>")
    return ("\r\n".join(lines) + "\r\n\r\n" + reply).encode()


def read_archives(manifest: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The archives' payloads as chunks, each with the payload's size and SHA-1 digest so far.

    ``last`` marks a record's last chunk, whose size and digest are those of
    the whole payload. A revisit has one empty chunk with the size and digest
    that its headers give.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        schema = pa.schema([
            ("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("target_uri", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_()),
        ])
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as archive:
                    for row in _records(archive, with_data):
                        rows.append(row)
                        size += len(row["data"] or b"") + 200
                        if size > 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("archive").repartition(partitions(manifest.sparkSession)).mapInArrow(read, CHUNKS)


class _Inflated:
    """Bytes of a file of compressed members, read as one stream."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.unpacker = file, zlib.decompressobj(31)
        self.data, self.at = b"", 0  # what is before ``at`` has been taken

    def more(self) -> bool:
        packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        packed = packed or self.file.read(CHUNK_BYTES // 16)
        if not packed:
            return False
        if self.unpacker.eof:
            self.unpacker = zlib.decompressobj(31)
        self.data, self.at = self.data[self.at :] + self.unpacker.decompress(packed, CHUNK_BYTES), 0
        return True

    def take(self, size: int) -> bytes:
        while len(self.data) - self.at < size:
            if not self.more():
                raise ValueError("archive ends within a record")
        self.at += size
        return self.data[self.at - size : self.at]

    def head(self) -> tuple[dict[str, str], int] | None:
        """Header fields up to an empty line, and how many bytes they took; none at the end."""
        while (end := self.data.find(b"\r\n\r\n", self.at)) < 0:
            if not self.more():
                if len(self.data) > self.at:
                    raise ValueError("archive ends within a header")
                return None
        size = end + 4 - self.at
        lines = self.take(size).decode().split("\r\n")[1:-2]
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, size


def _records(archive: pa.NativeFile, with_data: bool) -> Iterator[dict]:
    stream = _Inflated(archive)
    while found := stream.head():
        fields, _ = found
        reply, used = stream.head()
        left, size = int(fields["content-length"]) - used, 0
        revisit = fields["warc-type"] == "revisit"
        row = {
            "record_id": _number(fields["warc-record-id"]),
            "record_type": fields["warc-type"],
            "refers_to": _number(fields.get("warc-refers-to", "")),
            "target_uri": fields.get("warc-target-uri"),
        }
        digest, chunk = hashlib.sha1(), 0
        while left or not chunk:
            data = stream.take(min(left, CHUNK_BYTES))
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield row | {
                "chunk": chunk,
                "data": data if with_data else None,
                "payload_bytes": int(reply["content-length"]) if revisit else size,
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")
                if revisit
                else base64.b32encode(digest.digest()).decode(),
                "last": not left,
            }
            chunk += 1
        stream.take(4)


def _number(name: str) -> int | None:
    digits = name.strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each record holds."""
    folder = new_work_dir(spark, "archives")
    chunks = payload_chunks(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    manifest = stored(write_archives(chunks, folder), "archive-manifest")
    records = read_archives(manifest, folder, with_data=False).where("last")
    return records.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
