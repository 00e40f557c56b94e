"""WARC archives of web pages and a two-level index of their captures.

Tasks write archives of separately compressed records. The index sorts captures by reversed host and path, packs them
into compressed blocks and keeps the first line of every block in a sparse directory. A search opens one directory, finds
the block by bisection, reads that range of the index and then the record's range of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.files import reader, writer
from batterbox.llm.tables import stored
from batterbox.plans.common import fresh_output_dir
from batterbox.sources.tables import read_table

#: Payloads below this are always stored, even if an equal one exists.
SMALLEST_SHARED = 1000
BLOCK_LINES = 512
#: What a task looks up in the index, and how much it reads from archives. Rows that name records are too small to tell.
TASK_SEARCHES, TASK_BYTES = 100_000, 64 << 20
_PLAIN = "".join(map(chr, range(33, 127)))


class Part(NamedTuple):
    """A sorted range of the index: its first line and the files with its blocks and its directory."""

    first: bytes
    blocks: str
    directory: str


def url_key(url: str | None) -> str:
    """The sort key of a URL: the host's labels from the last to the first, then all after the host."""
    scheme, found, rest = quote(url or "", safe=_PLAIN).partition("://")
    rest = rest if found else scheme
    end = min((at for at in map(rest.find, "/?#") if at >= 0), default=len(rest))
    return ",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:]


def capture_key(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {page_id}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response, or a revisit of page ``refers_to``, which keeps the headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=_PLAIN)}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _page(urn: str | None) -> int | None:
    number = (urn or "None").rsplit(":", 1)[-1].rstrip(">")
    return None if number == "None" else int(number)


def parse_record(data: bytes) -> tuple:
    """page_id, type, page referred to, payload (null for a revisit), its length and its SHA-1 in hexadecimal."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        payload, size = None, int(http.rsplit(b"Content-Length: ", 1)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return _page(fields["WARC-Record-ID"]), kind, _page(fields.get("WARC-Refers-To")), payload, size, digest


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row (page_id, url, html) and return the captures: key, file, offset, length.

    Null pages have an empty payload. Of equal payloads of at least ``SMALLEST_SHARED`` bytes, the one with the largest
    page_id is stored and the others refer to it; exact repeats of that row are stored too. Archives of failed tasks stay
    behind without an entry.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    given = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    copied = stored(spark, given.filter(f"size >= {SMALLEST_SHARED}").groupBy("digest", "size").agg(
        F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "warc/copies")
    referring = given.join(copied, ["digest", "size"], "left").select(
        "page_id", "url", "payload", F.when(~F.col("stored_id").eqNullSafe(F.col("page_id")), F.col("stored_id")).alias("refers_to"))

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/archives/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in rows:
            out = out or writer(name)
            keys, places = [], []
            for page_id, url, payload, refers_to in zip(*batch.columns):
                page_id, url = page_id.as_py(), url.as_py()
                data = gzip.compress(record(page_id, url, payload.as_py(), refers_to.as_py(), date), 6)
                out.write(data)
                keys.append(capture_key(url, page_id))
                places.append((at, len(data)))
                at += len(data)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([name] * len(keys), pa.string()),
                 *(pa.array([p[i] for p in places], pa.int64()) for i in (0, 1))], names=["key", "file", "offset", "length"])
        if out:
            out.close()

    return stored(spark, referring.mapInArrow(write, "key string, file string, offset long, length long"), "warc/captures")


def write_index(spark: SparkSession, captures: DataFrame, folder: str) -> list[Part]:
    """Write the sorted index of ``captures`` and return its parts, one per range of keys."""

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (b"\t".join(str(v).encode() for v in row) for batch in rows for row in zip(*(c.to_pylist() for c in batch.columns)))
        if not (block := list(islice(lines, BLOCK_LINES))):
            return
        first, name = block[0], f"{folder}/index/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}"
        at = 0
        with writer(name + ".blocks") as blocks, writer(name + ".directory") as directory:
            while block:
                data = zlib.compress(b"\n".join(block))
                blocks.write(data)
                directory.write(b"%s\t%d\t%d\n" % (block[0], at, len(data)))
                at += len(data)
                block = list(islice(lines, BLOCK_LINES))
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([name])], names=["first", "name"])

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    parts = stored(spark, ordered.mapInArrow(write, "first binary, name string"), "warc/parts").collect()
    return [Part(bytes(p["first"]), p["name"] + ".blocks", p["name"] + ".directory") for p in sorted(parts, key=lambda p: bytes(p["first"]))]


@lru_cache(maxsize=4)
def _directory(name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
    with reader(name) as file:
        entries = [line.rsplit(b"\t", 2) for line in file.read().splitlines()]
    return [e[0] for e in entries], [(int(e[1]), int(e[2])) for e in entries]


@lru_cache(maxsize=4)
def _block(name: str, at: int, length: int) -> list[bytes]:
    with reader(name) as file:
        file.seek(at)
        return zlib.decompress(file.read(length)).split(b"\n")


def search(parts: list[Part], prefix: bytes) -> Iterator[list[bytes]]:
    """Key, file, offset and length of every capture whose index line starts with ``prefix``."""
    part = max(0, bisect_left(parts, prefix, key=lambda p: p.first) - 1)
    for part in parts[part:]:
        firsts, places = _directory(part.directory)
        for place in places[max(0, bisect_left(firsts, prefix) - 1) :]:
            lines = _block(part.blocks, *place)
            for line in lines[bisect_left(lines, prefix) :]:
                if not line.startswith(prefix):
                    return
                yield line.split(b"\t")


def _dealt(places: DataFrame, work: Column, most: int, order: list[str]) -> DataFrame:
    """``places`` sorted by ``order`` and divided among at least as many tasks as the cluster runs at once, each with ``most`` of ``work``."""
    spark = places.sparkSession
    places = stored(spark, places, "warc/places")
    tasks = max(spark.sparkContext.defaultParallelism, -(-(places.agg(F.sum(work)).first()[0] or 0) // most))
    return places.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def find_captures(wanted: DataFrame, parts: list[Part]) -> DataFrame:
    """(key, file, offset, length) of the captures that ``wanted`` (url, page_id) names; without a page_id, all of the URL.

    Searches run in key order, so neighbours share blocks.
    """

    def prefixes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{url_key(u)} " if every else f"{capture_key(u, p)}\t"
                           for u, p, every in zip(*(c.to_pylist() for c in batch.columns))], pa.string())], names=["prefix"])

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            lines = (line for prefix in batch.column(0).to_pylist() for line in search(parts, prefix.encode()))
            while found := list(islice(lines, 10_000)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i].decode() for f in found]) for i in (0, 1)] + [pa.array([int(f[i]) for f in found]) for i in (2, 3)],
                    names=["key", "file", "offset", "length"])

    every = F.lit("page_id" not in wanted.columns)
    page_id = F.lit(None).cast("long") if "page_id" not in wanted.columns else F.col("page_id")
    keys = wanted.select("url", page_id.alias("page_id"), every.alias("every")).mapInArrow(prefixes, "prefix string").distinct()
    return _dealt(keys, F.lit(1), TASK_SEARCHES, ["prefix"]).mapInArrow(
        find, "key string, file string, offset long, length long")


def read_captures(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """The records at ``captures`` (file, offset, length), read archive by archive in order of their place."""

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string())
        names = ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        for batch in rows:
            places = zip(*(c.to_pylist() for c in batch.columns))
            while some := list(islice(places, 256)):
                records = []
                for wanted, offset, length in some:
                    if wanted != name:
                        name, file = wanted, reader(wanted)
                    file.seek(offset)
                    found = parse_record(gzip.decompress(file.read(length)))
                    records.append(found if payloads else (*found[:3], None, *found[4:]))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], k) for i, k in enumerate(kinds)], names=names)

    return _dealt(captures.select("file", "offset", "length"), F.col("length"), TASK_BYTES, ["file", "offset"]).mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, find each one's record through the index and return what it says."""
    pages = read_table(spark, folder, "pages")
    target = fresh_output_dir(spark, "warc/files")
    parts = write_index(spark, write_archives(spark, pages, target), target)
    found = read_captures(find_captures(pages.select("url", "page_id"), parts), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
