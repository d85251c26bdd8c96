"""WARC archives of web pages, with a two-level index of their captures.

Every record is a gzip member of its own, so it can be read from its offset. The
index has one line per capture, sorted by a key that starts with the reversed
host name. Lines are compressed in blocks, and a sparse directory keeps the
first and last key of each block; each index file ends with its own part of it.
A lookup searches the directory by halves, reads the blocks found by range,
searches their lines by halves, and then reads single records.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.stores import new_file, opened, read_range
from promolift.llm.words import slices

FILE_BYTES, BLOCK_LINES = 256 << 20, 2000
#: Records that a task reads back, and parts into which pages with one payload are dealt.
TASK_RECORDS, COPY_PARTS = 5_000, 8
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACES = "file string, offset long, size long"
DIRECTORY = "first string, last string, file string, offset long, size long, captures long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: ``https://www.Example.org:443/a?b#c`` becomes ``org,example)/a?b``."""
    rest = (url or "").strip().partition("://")[2] or (url or "").strip()
    rest = rest.partition("#")[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    host, path = rest[:cut].rpartition("@")[2].partition(":")[0].lower(), rest[cut:] or "/"
    # An index line ends its key with a space.
    return (",".join(reversed(host.removeprefix("www.").split("."))) + ")" + path).replace(" ", "%20")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "urn:none"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(body),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record, with its HTTP headers and payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), "payload": payload}


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> DataFrame:
    """Write a record for every page, and the index of all captures.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads
    of at least ``min_bytes`` bytes, the one with the smallest id is a response
    and the others are revisits of it. A null page is an empty payload, a null
    URL the target ``urn:none``; rows with a null id cannot be referred to and
    are left out, and repeated ids each get a record.

    Returns the directory of index blocks, stored in ``folder`` beside the files.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id IS NOT NULL")
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Copies of a common page carry their text, so they look up the first one in several parts.
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPY_PARTS - 1).cast("long"))).alias("part")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(COPY_PARTS)))
    typed = rows.join(shared.where("n > 1").select("digest", "first", parts), ["digest", "part"], "left")
    typed = typed.select("page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in slices(batches, "html") for page in batch.to_pylist())
        for page in pages:
            captures = []
            out, uri = new_file(f"{folder}/warc", ".warc.gz")
            with out:
                for page in chain([page], pages):
                    at = out.tell()
                    out.write(gzip.compress(record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date), 6, mtime=0))
                    captures.append((url_key(page["url"]), page["page_id"], uri, at, out.tell() - at))
                    if out.tell() >= FILE_BYTES:
                        break
            # Captures are named only once their file is complete.
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*captures)], ["key", "page_id", "file", "offset", "size"])

    typed.mapInArrow(write, "key string, page_id long, file string, offset long, size long").write.parquet(f"{folder}/captures")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, out, uri, blocks = [], None, "", []

        def flush() -> None:
            data = zlib.compress("\n".join(f"{json.dumps(key)[1:-1]} {json.dumps(rest)}" for key, rest in lines).encode())
            blocks.append((lines[0][0], lines[-1][0], uri, out.tell(), len(data), len(lines)))
            out.write(data)
            lines.clear()

        for batch in batches:
            for line in batch.to_pylist():
                if out is None:
                    out, uri = new_file(f"{folder}/index", ".cdx.z")
                lines.append((line.pop("key"), line))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out is not None:
            out.write(zlib.compress(json.dumps([[first, last, offset, size] for first, last, _, offset, size, _ in blocks]).encode()))
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["first", "last", "file", "offset", "size", "captures"])

    captures = spark.read.parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, DIRECTORY).write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


def index_lines(file: str, offset: int, size: int) -> list[tuple[str, dict]]:
    """The captures of an index block, in order of their keys."""
    lines = zlib.decompress(read_range(file, offset, size)).decode().split("\n")
    return [(json.loads(f'"{key}"'), json.loads(rest)) for key, rest in (line.split(" ", 1) for line in lines)]


def find_captures(directory: DataFrame, url: str) -> list[dict]:
    """All records of one URL, read by range from the archives."""
    key = url_key(url)
    found = []
    for block in directory.where((F.col("first") <= key) & (F.col("last") >= key)).orderBy("first").toLocalIterator():
        lines = index_lines(block["file"], block["offset"], block["size"])
        at = bisect.bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            found.append(lines[at][1])
            at += 1
    return [parse(gzip.decompress(read_range(c["file"], c["offset"], c["size"]))) for c in found]


def tasks_for(directory: DataFrame) -> int:
    """Tasks for work on captures. Adaptive execution would join such short rows into one task if none were named."""
    return -(-(directory.agg(F.sum("captures")).first()[0] or 1) // TASK_RECORDS)


def all_places(directory: DataFrame) -> DataFrame:
    """Where the records of all captures lie."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                places = [line for _, line in index_lines(block["file"], block["offset"], block["size"])]
                yield pa.RecordBatch.from_pylist(places).select(["file", "offset", "size"])

    return directory.mapInArrow(captures, PLACES)


def find_places(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """Where the records of the URLs in column ``url`` lie; each record once, also if its URL is asked for repeatedly.

    Tasks take the URLs in order of their keys. They know the first and last key
    of each index file (one per task that wrote the index), read the directory
    at the end of the files that they need, and name the blocks to search. These
    are dealt anew, so that no task reads all blocks of a very common URL.
    """
    ends = directory.groupBy("file").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max(F.col("offset") + F.col("size")).alias("end"))
    files = sorted((r["first"], r["last"], r["file"], r["end"]) for r in ends.collect())

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch.column(0).to_pylist()), pa.string())], ["key"])

    def holding(ranges: list, key: str) -> Iterator[list]:
        """Those of the sorted ranges, given by their first and last key, that may hold a key."""
        at = bisect.bisect_left(ranges, key, key=lambda one: one[1])
        while at < len(ranges) and ranges[at][0] <= key:
            yield ranges[at]
            at += 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, inside = "", []
        for batch in batches:
            found: dict[tuple, list[str]] = {}
            for key in batch.column("key").to_pylist():
                for _, _, file, end in holding(files, key):
                    if file != name:
                        name, inside = file, json.loads(zlib.decompress(read_range(file, end)))
                    for _, _, offset, size in holding(inside, key):
                        found.setdefault((file, offset, size), []).append(key)
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found)), pa.array(list(found.values()))], ["file", "offset", "size", "keys"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                lines, places = index_lines(block["file"], block["offset"], block["size"]), []
                for key in block["keys"]:
                    at = bisect.bisect_left(lines, key, key=lambda line: line[0])
                    while at < len(lines) and lines[at][0] == key:
                        places.append(lines[at][1])
                        at += 1
                if places:
                    yield pa.RecordBatch.from_pylist(places).select(["file", "offset", "size"])

    tasks = tasks_for(directory)
    wanted = urls.select("url").mapInArrow(keys, "key string").distinct().repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return wanted.mapInArrow(blocks, f"{PLACES}, keys array<string>").repartition(tasks, "file", "offset").mapInArrow(captures, PLACES)


def read_archive(directory: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Read the records of the URLs in column ``url``, or every record that the index names.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    A null URL asks for records without one; URLs that the archive lacks give no
    row. Fails if the payload of a response does not have its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = "", None
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = []
            for i, place in enumerate(batch.to_pylist(), 1):
                if place["file"] != name:
                    if source:
                        source.close()
                    name = place["file"]
                    store, path = opened(name)
                    source = store.open_input_file(path)
                source.seek(place["offset"])
                one = parse(gzip.decompress(source.read(place["size"])))
                fields, whole = one["fields"], one["fields"]["WARC-Type"] == "response"
                stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if whole and digest(one["payload"]) != stated:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                number = lambda field: int(fields[field][len("<urn:page:") : -1]) if field in fields else None
                rows.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], number("WARC-Refers-To"), stated,
                             int(one["http"]["Content-Length"]), one["payload"] if whole else None))
                if i % 500 == 0 or i == len(batch):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []

    places = all_places(directory) if urls is None else find_places(directory, urls)
    # Neighbours in a file are read together, and a large file is still shared between tasks.
    places = places.repartitionByRange(tasks_for(directory), "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
