"""Web archives (WARC 1.1) compressed record by record with a shared Zstandard dictionary.

Small pages compress poorly alone. Each archive therefore starts with a skippable frame that
holds a dictionary trained on some of the records; every record is a frame of its own behind it, so
that any record can be read by its offset and the file needs nothing beside it.

Pages with equal payloads of at least 100 bytes are stored once: the one with the smallest id
is a response, the others are revisits that refer to it.

Null payloads and URLs count as empty. Rows that repeat an id are separate records; a page with a
null id is never referred to, and when all pages with a payload lack an id, each is a response.
An empty table makes no archive and reads back as an empty table.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certwatch.llm.staging import staged

LEAST_SHARED = 100
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on so many records at most, each up to so many characters.
SAMPLES, SAMPLE_CHARS = 400, 16_384
CHUNK = 1 << 20

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the first records at hand; empty if they are too few to train on."""
    sample = pages.where(F.length("payload") > 0).select(F.substring("payload", 1, SAMPLE_CHARS)).limit(SAMPLES).collect()
    texts = [bytes(text) for (text,) in sample]
    if len(texts) < 10 or sum(map(len, texts)) < 10 * 1024:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, texts)) // 8)
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:  # records without anything in common
        return b""


def _record(page: dict, now: str) -> bytes:
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    name = "" if page["page_id"] is None else page["page_id"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": now,
        "WARC-Target-URI": quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``payload`` (binary) as archives; returns their ``path`` and number of ``records``.

    One archive for each task that has pages. Tasks name their files anew at each try, and only
    the returned list tells which are complete, so a lost executor leaves no half archive in use.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    pages = pages.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    dictionary, now = train_dictionary(pages), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        system, root = fs.FileSystem.from_uri(folder)
        name, count, out = f"{uuid.uuid4().hex}.warc.zst", 0, None
        for batch in batches:
            for row in range(len(batch)):
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(f"{root}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(compressor.compress(_record(batch.slice(row, 1).to_pylist()[0], now)))
                count += 1
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["path", "records"])

    return staged(pages.mapInArrow(run, "path string, records long"), "archives")


def frames(read) -> Iterator[bytes]:
    """The records of one archive; ``read(n)`` gives its next bytes."""
    buffer, decompressor = read(CHUNK), zstandard.ZstdDecompressor()
    if buffer[:4] == struct.pack("<I", DICTIONARY_FRAME):
        size = struct.unpack("<I", buffer[4:8])[0]
        while len(buffer) < 8 + size:
            buffer += read(CHUNK)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(buffer[8 : 8 + size]))
        buffer = buffer[8 + size :]
    while buffer or (buffer := read(CHUNK)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(buffer))
            if frame.eof:
                buffer = frame.unused_data
                break
            if not (buffer := read(CHUNK)):
                raise EOFError("the archive ends within a record")
        yield b"".join(parts)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    stored = fields["WARC-Type"] == "response"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if stored and (len(payload) != size or sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"), digest, size, payload if stored else None


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives in column ``path``, with the columns of ``RECORDS``; stored payloads are checked against their digest.

    A revisit has its payload's digest and size but no ``payload``.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        batch_of = lambda rows: pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name) as file:
                    for record in frames(file.read):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size > 4 * CHUNK:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks).mapInArrow(run, RECORDS)
