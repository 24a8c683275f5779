"""WARC archives compressed with a dictionary of their own.

Each archive is a .warc.zst file: a leading skippable frame with a Zstandard
dictionary built from the archive's records, then one frame for each record, so
any record can be read alone.  Pages with the same payload are stored once; the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.llm.tables import corpus_table
from kopilka.plans.common import materialize
from kopilka.session import shared_dir

# The frame type that holds the dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 100_000
# An archive is closed at this size before compression, which bounds a task's memory.
ARCHIVE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` is given; that has HTTP headers but no payload."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A whole .warc.zst file; records too few or too small for a dictionary are compressed without one."""
    step = max(1, sum(map(len, records)) // (100 * DICTIONARY_BYTES))
    options = {}
    head = b""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=256, d=8)
        packed = zstandard.ZstdCompressor(level=9).compress(trained.as_bytes())
        head = struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed
        options["dict_data"] = trained
    except zstandard.ZstdError:
        pass
    compressor = zstandard.ZstdCompressor(level=6, write_checksum=True, **options)
    return head + b"".join(map(compressor.compress, records))


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a .warc.zst file, one record in memory at a time."""
    at, options = 0, {}
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        at = 8 + size
        options["dict_data"] = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8:at]))
    reader = zstandard.ZstdDecompressor(**options)
    rest = memoryview(data)[at:]
    while len(rest):
        frame = reader.decompressobj()
        record = frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data):]
        head, _, body = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[:int(headers["Content-Length"])]


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: of equal payloads the page with the largest id, null for itself.

    Payloads are compared by SHA-1 and length.  The groups are found on digests
    alone, so pages travel by their ids and not by a payload that many share.
    """
    payload = F.coalesce("html", F.lit(""))
    marked = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("sha1"), F.octet_length(payload).alias("size"))
    digests = materialize(marked.select("page_id", "sha1", "size"))
    shared = materialize(digests.groupBy("sha1", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                         .where("least < refers_to").drop("least"))
    revisits = digests.join(shared, ["sha1", "size"]).where("page_id < refers_to").distinct()
    # by payload too, as a page_id may come with several
    return marked.join(revisits, ["page_id", "sha1", "size"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html, refers_to) as archives in ``folder`` and returns (path, records).

    ``folder`` is a path or URI that all executors reach.  A task that is run
    again writes new files, and only files in the returned table count.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def close(records: list[bytes]) -> pa.RecordBatch:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                out.write(archive(records))
            return pa.RecordBatch.from_pydict({"path": [path.removeprefix(root + "/")], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                records.append(warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"))


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row for each record of the archives named in ``files`` (path): the page, its payload's size and digest.

    A response's payload is measured and checked against its digest; for a
    revisit both come from its headers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        names = [field.split()[0] for field in RECORD.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(f"{root}/{path}") as file:
                    data = file.read()
                rows = []
                for headers, block in read_archive(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = None
                    if headers["WARC-Type"] == "revisit":
                        size = int(http.decode().rpartition("Content-Length: ")[2])
                        refers_to = int(_PAGE.fullmatch(headers["WARC-Refers-To"])[1])
                    elif payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                    rows.append((int(_PAGE.fullmatch(headers["WARC-Record-ID"])[1]), size, digest, headers["WARC-Type"], refers_to))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    spark = files.sparkSession
    return files.select("path").repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page in the shared folder and returns what is read back, one row for each page.

    A null html is an empty payload.
    """
    pages = corpus_table(spark, data_dir, "pages")
    folder = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    return read_archives(write_archives(with_revisits(pages), folder), folder)
