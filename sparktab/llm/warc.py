"""WARC archives compressed record by record with a dictionary of their own.

An archive starts with a skippable Zstandard frame that holds the dictionary,
built from the archive's records; every record is a frame of its own, so a
reader can seek to any of them.  Archives are written by the tasks straight to
the target file system and read back with Spark's binary file source.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise

DICTIONARY_FRAME = 0x184D2A5D
_RECORD_ID = "urn:record:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: str, fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), *fields, ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', v) if k == 'WARC-Target-URI' else v}\r\n" for k, v in head if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def page_record(key: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, revisits: bool, date: str) -> bytes:
    """A response record, or a revisit record that leaves the payload to the response it names."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Date", date), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if revisits:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>")]
    fields.append(("Content-Type", "application/http; msgtype=response"))
    return _record("revisit" if revisits else "response", f"{_RECORD_ID}{key}", fields, http if revisits else http + payload)


def build_dictionary(records: list[bytes], dictionary_bytes: int) -> bytes:
    """A dictionary from an archive's records, spread evenly over it; the first record's bytes if they are too few to train on."""
    wanted = 100 * dictionary_bytes  # the sample size that the Zstandard authors advise
    step = max(1, -(-sum(map(len, records)) // wanted))
    try:
        return zstandard.train_dictionary(dictionary_bytes, [r[:131072] for r in records[::step]], d=8, k=256).as_bytes()
    except zstandard.ZstdError:
        return records[0][:dictionary_bytes]


def compress_archive(records: list[bytes], dictionary_bytes: int = 65536, level: int = 3) -> Iterator[bytes]:
    """The frames of an archive: its dictionary, then each record."""
    dictionary = build_dictionary(records, dictionary_bytes)
    yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
    yield from map(packer.compress, records)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    magic, length = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + length]))
    rest = memoryview(archive)[8 + length:]
    while rest:
        frame = unpacker.decompressobj()
        record = frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data):]
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
        yield fields, block[:int(fields["Content-Length"])]


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _store(path: str, name: str, frames: Iterator[bytes]) -> int:
    """Write a file under a name of this attempt, then give it its own name, so no half-written archive is ever read."""
    system, folder = _file_system(path)
    system.create_dir(folder, recursive=True)
    written, own = 0, f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        for frame in frames:
            written += out.write(frame)
    try:
        system.move(own, f"{folder}/{name}")
    except OSError:  # some stores don't replace: another attempt at this task has stored the same archive
        if system.get_file_info(f"{folder}/{name}").type != pafs.FileType.File:
            raise
        system.delete_file(own)
    return written


def write_archives(pages: DataFrame, path: str, date: datetime, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_bytes: int = 0, archive_bytes: int = 32_000_000) -> tuple[int, int]:
    """Write a record for every page into archives under ``path``; returns (archives, bytes) in total.

    Of pages with equal payloads of ``revisit_bytes`` or more, the one with the
    smallest id is a response and the others are revisits of it; a null
    payload is empty.  Null ids sort last, and of rows that repeat both the
    payload and the smallest id, one is the response.  A task's archive is closed when its records
    reach ``archive_bytes``.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "copies"))
    repeated = materialise(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest", "id").agg(F.count("*").alias("copies"))
                           .groupBy("digest").agg(first.alias("first"), F.sum("copies").alias("n")).where("n > 1")
                           .select("digest", F.col("first.id").alias("first"), F.col("first.copies").alias("copies")), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left")
    is_first = F.coalesce(F.col("id").eqNullSafe(F.col("first")), F.lit(False)) & F.col("copies").isNotNull() & (F.octet_length("payload") >= revisit_bytes)
    rows = rows.withColumn("revisits", F.col("copies").isNotNull() & ~is_first & (F.octet_length("payload") >= revisit_bytes))
    if not repeated.where("copies > 1").isEmpty():  # ids repeat: pick one row among the copies of a response
        order = Window.partitionBy("digest").orderBy(F.col("url").asc_nulls_last())
        several = is_first & (F.col("copies") > 1)
        rows = rows.where(~F.coalesce(several, F.lit(False))).union(rows.where(several).withColumn("revisits", F.row_number().over(order) > 1))
    marked = rows.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("first").cast("string"), "revisits")
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, archives, held, size, written = TaskContext.get().partitionId(), 0, [], 0, 0
        about = _record("warcinfo", f"{_RECORD_ID}info", [("WARC-Date", stamp), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
        for batch in batches:
            columns = batch.columns
            for i in range(batch.num_rows):
                key, url, body, digest, refers_to, revisits = (c[i].as_py() for c in columns)
                held.append(page_record(key or "", url, body, digest, refers_to or "", revisits, stamp))
                size += len(held[-1])
                if size >= archive_bytes:
                    written += _store(path, f"part-{part:06d}-{archives:04d}.warc.zst", compress_archive([about, *held]))
                    archives, held, size = archives + 1, [], 0
        if held:
            written += _store(path, f"part-{part:06d}-{archives:04d}.warc.zst", compress_archive([about, *held]))
            archives += 1
        yield pa.RecordBatch.from_arrays([pa.array([archives]), pa.array([written])], names=["archives", "bytes"])

    total = marked.mapInArrow(write, "archives long, bytes long").agg(F.sum("archives"), F.sum("bytes")).first()
    return total[0] or 0, total[1] or 0


RECORD_COLUMNS = "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Page records of all archives under ``path``, with ``RECORD_COLUMNS``.

    A response's length and digest are taken from its payload, and a digest
    that differs from the recorded one fails the job; a revisit has no payload
    and keeps what was recorded.  Without archives the result is empty.
    """
    system, folder = _file_system(path)
    if system.get_file_info(folder).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], RECORD_COLUMNS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD_COLUMNS.split(", "))])
        for batch in batches:
            for content in batch.column(0):
                found, size = [], 0
                for fields, block in read_records(content.as_py()):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if fields["WARC-Type"] == "response" and (b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)) != (digest, length):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    key, refers_to = (fields.get(k, "").removeprefix(f"<{_RECORD_ID}").removesuffix(">") or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    found.append((key, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, length, digest, payload if with_payload else None))
                    size += len(payload) * with_payload
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(rows, RECORD_COLUMNS)
