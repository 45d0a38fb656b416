"""Web archives with Zstandard-compressed records and a dictionary in front.

A page becomes a WARC record of type response, or of type revisit when an
earlier page, by page_id, has the same payload; a revisit points to that
response and stores no payload. Each task writes its pages to archive files.
It builds a compression dictionary from the first records of a file and puts
it into a skippable frame at the file's start. Every record is then compressed
on its own with the dictionary, so a reader can start at any record.

Archives lie in a folder that the whole cluster shares. A file's name is drawn
anew for each attempt of a task, and the table of written files lists those of
finished attempts only, so a lost executor leaves at most a file that nothing
reads.

A null payload counts as empty, and payloads under 100 bytes are always
stored. Rows that repeat a page_id and its payload are written as often as
they occur. A page without an id gets an empty one. An empty table gives no
archives and an empty result.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemart.context import shared_folder, written

LEAST_REVISIT_BYTES = 100  # payloads under this size are stored each time
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # records from which a file's dictionary is built
ARCHIVE_BYTES = 64 << 20  # uncompressed bytes after which a new file starts
MOST_READERS = 20_000  # tasks that read archives; beyond that, each reads several
DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
NO_DATE = "1970-01-01T00:00:00Z"  # the table of pages has no time of the visit


class Record(NamedTuple):
    """What an archive says about one page."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 date: str = NO_DATE) -> bytes:
    """A WARC record: a revisit of ``refers_to`` if it is given, else a response with the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    url = "".join((url or "about:blank").split()) or "about:blank"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode(errors="replace") + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def parse_record(record: bytes) -> Record:
    """Read a record back; a stored payload is measured and hashed anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    page_id = _page_id(fields["warc-record-id"])
    if fields["warc-type"] == "revisit":
        return Record(page_id, int(_fields(http)["content-length"]),
                      fields["warc-payload-digest"].removeprefix("sha256:"), "revisit",
                      _page_id(fields["warc-refers-to"]))
    return Record(page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None)


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records to one archive until it is full or none is left; how many it holds."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return 0
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too few or too short records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(first)[:DICTIONARY_BYTES],
                                                   dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for r in first:
        out.write(compressor.compress(r))
    n = len(first)
    while size < ARCHIVE_BYTES and (r := next(records, None)) is not None:
        out.write(compressor.compress(r))
        size += len(r)
        n += 1
    return n


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    rest = b""
    while True:
        frame, out = decompressor.decompressobj(), []
        while not frame.eof:
            rest = rest or source.read(1 << 20)
            if not rest:
                if out:
                    raise ValueError("the archive ends inside a record")
                return
            out.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(out)


def _payload_digest() -> Column:
    return F.unhex(F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256))


def repeated_pages(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a smaller page_id has: page_id, digest of the payload and refers_to."""
    size = F.octet_length(F.coalesce("html", F.lit("")))
    seen = written(pages.filter(size >= LEAST_REVISIT_BYTES).select("page_id", _payload_digest().alias("digest")),
                   "page-digests")
    groups = (seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    return seen.join(groups, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives below ``folder``; their paths and numbers of records."""

    def write(batches):
        fs, base = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        records = (build_record(page_id, url, (html or "").encode(errors="replace"), refers_to)
                   for b in batches for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in b.columns)))
        for first in records:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{base}/{name}") as out:
                n = write_archive(out, _chain(first, records))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [n]})

    repeats = repeated_pages(pages).withColumnRenamed("page_id", "repeat_id")
    # pages that share an id may differ in their payload
    same = (F.col("page_id") == F.col("repeat_id")) & (_payload_digest() == F.col("digest"))
    rows = (pages.select("page_id", "url", "html").join(repeats, same, "left")
            .select("page_id", "url", "html", "refers_to"))
    return written(rows.mapInArrow(write, "path string, n_records long"), "archive-files")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(files: DataFrame) -> DataFrame:
    """What the archives at ``path`` say about every page."""

    def read(batches):
        for b in batches:
            for path in b.column(0).to_pylist():
                fs, name = pyarrow.fs.FileSystem.from_uri(path)
                with fs.open_input_stream(name) as source:
                    rows = [parse_record(r)._asdict() for r in read_archive(source)]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return files.repartitionByRange(min(max(1, files.count()), MOST_READERS), "path").select("path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold, read back from them."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    return read_archives(write_archives(pages, folder))
