"""Web archives: WARC records in Zstandard frames that share a dictionary.

Each file begins with a skippable frame holding a dictionary built from its own
records; every record is a frame of its own, so a reader can start at any.
Payloads equal to another record's are stored once and revisited by the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.files import open_file, write_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that a dictionary is built from, in bytes; a file holds FILE_BYTES before compression.
SAMPLE_BYTES = 6 << 20
FILE_BYTES = 64 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The upper half of the record ids of pages that have an id; the lower half is that id.
PAGE_SPACE = 0x6F627366_6C6F_8077
READ_SCHEMA = ("record_type string, page_id long, url string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary")


def record_id(page_id: int | None) -> str:
    """A record id from which ``page_number`` gives the page's id; a page without one gets a random id."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    return f"<urn:uuid:{uuid.UUID(int=PAGE_SPACE << 64 | page_id & (1 << 64) - 1)}>"


def page_number(record: str | None) -> int | None:
    """The page's id in a record id, or null."""
    number = uuid.UUID(record[10:-1]).int if record else 0
    if number >> 64 != PAGE_SPACE:
        return None
    return (number & (1 << 64) - 1 ^ 1 << 63) - (1 << 63)


def record(page: dict, date: str) -> bytes:
    """One WARC record. The HTTP header of a revisit gives the length of the payload it refers to."""
    payload = page["payload"]
    revisit = page["holder"] is not None and page["holder"] != page["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page['page_id'])}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {quote(page['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        *([f"WARC-Refers-To: {record_id(page['holder'])}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> list[bytes]:
    """The parts of one file: a dictionary frame, if the records suffice to build one, and a frame for each record."""
    step, samples = -(-sum(map(len, records)) // SAMPLE_BYTES), records
    if step > 1:
        samples = records[::step]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform records
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        return [compress(x) for x in records]
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary).compress
    content = dictionary.as_bytes()
    return [struct.pack("<II", DICTIONARY_FRAME, len(content)), content, *map(compress, records)]


def frames(file) -> Iterator[bytes]:
    """The records of an open archive."""
    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    dictionary = None
    if magic == DICTIONARY_FRAME:
        dictionary, head = zstandard.ZstdCompressionDict(file.read(size)), b""
    reader, pending = zstandard.ZstdDecompressor(dict_data=dictionary), head
    while pending := pending or file.read(32 << 10):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not pending and not (pending := file.read(32 << 10)):
                raise EOFError("the last record is cut off")
            parts.append(frame.decompress(pending))
            pending = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """A record's fields; a response's digest is taken from its payload and must equal the one it states."""
    head, block = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_type": fields["WARC-Type"], "page_id": page_number(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": page_number(fields.get("WARC-Refers-To")), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of records with equal payloads of at least ``revisit_from`` bytes, that with the largest page_id is a
    response and the others revisit it. A null html is an empty payload. A page without an id is always a
    response, and so is each repeat of a response's row. ``folder/files`` lists the archives; an empty table
    writes none.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": [write_file(folder, ".warc.zst", archive(records))]})

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for page in batch.slice(start, 256).to_pylist():
                    records.append(record(page, date))
                    held += len(records[-1])
                    if held >= file_bytes:
                        yield close()
                        records, held = [], 0
        if records:
            yield close()

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    stored = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    holders = (stored.where((F.octet_length("payload") >= revisit_from) & F.col("page_id").isNotNull())
               .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").drop("copies"))
    holder = F.when(F.col("page_id").isNotNull(), F.col("holder")).alias("holder")
    joined = stored.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", holder)
    joined.mapInArrow(write, "file string").write.parquet(f"{folder}/files")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, with ``READ_SCHEMA``; payloads are null without ``payloads``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column("file").to_pylist():
                rows, held = [], 0
                with open_file(address) as file:
                    for data in frames(file):
                        rows.append(parse(data))
                        held += len(data)
                        if not payloads:
                            rows[-1]["payload"] = None
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in READ_SCHEMA.split(", "))])
    files = spark.read.parquet(f"{folder}/files")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, READ_SCHEMA)
