"""Web archives: writing WARC files, and reading them in parallel by verified record boundaries.

Records are stored one after another, so only a walk from the file's start tells
a record from text that merely looks like one.  To read a large file in parts,
each task lists the candidates in its part, with the offset where the next
record would start, and follows them to the part's end.  Pointer jumping over
the parts then finds where the true chain enters each, and only candidates on
the chain are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import open_store, pick, shared_folder, text_blocks, texts_of
from shopseg.sources.storage import materialize

MAGIC = b"WARC/1.1\r\n"
#: Bytes of a file that one task reads, and those read for a record's header at first; a longer one is read on.
PART_BYTES = 16 << 20
HEADER_BYTES = 64 << 10
END = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length: *([0-9]+)\r\n", re.IGNORECASE)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: All records carry this date: a table of pages has none of its own.
UNDATED = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"\s", "%20", url or "")
    lines = [
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {UNDATED}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return MAGIC + "\r\n".join(lines).encode() + END + block + END


def first_pages(marked: DataFrame) -> DataFrame:
    """For each payload digest that several rows share, the smallest key as ``first``.

    Only digests and keys are grouped, and repeats collapse before they are shuffled.
    """
    shared = marked.where("digest is not null").groupBy(F.col("digest").alias("of")).agg(F.min("key").alias("first"), F.count("*").alias("n"))
    return shared.where("n > 1").drop("n")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payloads compressed for the shuffle, as ``packed``."""
    for block in text_blocks(batches):
        packed = pa.array([zlib.compress(text.encode(), 1) for text in texts_of(block)], pa.binary())
        yield pa.RecordBatch.from_arrays([*[block.column(c) for c in ("key", "url", "digest")], packed], names=["key", "url", "digest", "packed"])


def write_warc(pages: DataFrame, location: str | None = None, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> str:
    """Write a record for every row and return the folder's URI.

    Of pages with equal payloads the one with the smallest key is a response
    record and the others refer to it.  A null page is empty.  A row without a
    key is a response record of its own.  Rows that repeat a key and its payload
    are responses too.  Files of tasks that were lost stay unlisted.
    """
    folder = shared_folder(pages.sparkSession, "warc", location)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, size = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{root}/{name}") as file:
            for block in text_blocks(batches, "packed"):
                for row in block.to_pylist():
                    payload = zlib.decompress(row["packed"])
                    refers_to = row["first"] if row["first"] != row["key"] and row["key"] is not None else None
                    size += file.write(data := record(row["key"], row["url"], payload, payload_digest(payload), refers_to)) or len(data)
        if size:
            yield pa.RecordBatch.from_pydict({"file": [name], "size": [size]}, schema=pa.schema([("file", pa.string()), ("size", pa.int64())]))

    rows = pick(pages, key=key, url=url, text=html).select(F.col("key").cast("long"), "url", F.coalesce("text", F.lit("")).alias("text"))
    marked = rows.withColumn("digest", F.when(F.octet_length("text") >= least_bytes, F.sha2(F.encode("text", "UTF-8"), 256)))
    packed = marked.mapInArrow(_pack, "key long, url string, digest string, packed binary")
    packed.join(first_pages(marked), F.col("digest") == F.col("of"), "left").mapInArrow(write, "file string, size long").write.parquet(f"{folder}/index")
    return folder


def candidates(data: bytes, at: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the file of what looks like a record's start in the first ``size`` bytes, and of the records that would follow."""
    starts, nexts = [], []
    found = data.find(MAGIC)
    head, length = data.find(END), LENGTH.search(data)
    while 0 <= found < size:
        # Both stay the next ones until passed, so that a long text is searched once.
        if 0 <= head < found:
            head = data.find(END, found)
        if length and length.start() < found:
            length = LENGTH.search(data, found)
        if head < 0 or not length:
            break
        if length.end() <= head + 2:
            starts.append(at + found)
            nexts.append(at + head + 2 * len(END) + int(length[1]))
        found = data.find(MAGIC, found + 1)
    return np.array(starts, np.int64), np.array(nexts, np.int64)


def _jump(starts: np.ndarray, nexts: np.ndarray, end: int) -> np.ndarray:
    """Where each candidate's chain leaves the part; -1 if it breaks off before."""
    if not len(starts):
        return nexts
    leaves = nexts.copy()
    while (inside := (leaves >= 0) & (leaves < end)).any():
        slot = np.minimum(np.searchsorted(starts, leaves[inside]), len(starts) - 1)
        leaves[inside] = np.where(starts[slot] == leaves[inside], leaves[slot], -1)
    return leaves


def _read(store: fs.FileSystem, path: str, at: int, size: int) -> bytes:
    """A part of a file and some more, at least to the end of the last header that may start in it."""
    with store.open_input_file(path) as file:
        data = file.read_at(min(size + HEADER_BYTES, file.size() - at), at)
        last = data.rfind(MAGIC, 0, size + len(MAGIC) - 1)
        while last >= 0 and data.find(END, last) < 0 and at + len(data) < file.size():
            data = file.read_at(min(2 * len(data), file.size() - at), at)
        return data


def file_parts(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``file``, ``size`` and ``at``, the start of every part of every listed file."""
    index = spark.read.parquet(f"{folder}/index")
    parts = index.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_bytes).cast("long"))).alias("at"))
    return parts.repartition(max(1, parts.count()))


def part_entries(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """``file`` and ``entry``: the first true record of each part that has one.

    Raises an error if a file's records don't end where the file does.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            data = _read(store, f"{root}/{row['file']}", row["at"], part_bytes)
            starts, nexts = candidates(data, row["at"], part_bytes)
            leaves = _jump(starts, nexts, min(row["at"] + part_bytes, row["size"]))
            yield pa.RecordBatch.from_pydict({"file": pa.array([row["file"]] * len(starts), pa.string()), "start": starts, "leaves": leaves})

    steps = materialize(file_parts(spark, folder, part_bytes).mapInArrow(scan, "file string, start long, leaves long"), "warc_steps")
    single = steps
    reached = steps.where("start = 0").select("file", F.col("start").alias("entry"))
    n_reached = -1
    while True:
        # ``reached`` holds the first 2**k entries of each file, ``steps`` leads 2**k parts ahead.
        ahead = reached.join(steps, (reached["file"] == steps["file"]) & (reached["entry"] == steps["start"])).select(reached["file"], F.col("leaves").alias("entry"))
        ahead = ahead.join(steps.select("file", F.col("start").alias("entry")), ["file", "entry"], "left_semi")
        reached = materialize(reached.unionByName(ahead).distinct(), "warc_entries")
        if n_reached == (n_reached := reached.count()):
            break
        then = steps.select(F.col("file").alias("f"), F.col("start").alias("s"), F.col("leaves").alias("then"))
        longer = steps.join(then, (F.col("file") == F.col("f")) & (F.col("leaves") == F.col("s")))
        steps = materialize(steps.join(longer.select("file", "start", "then"), ["file", "start"], "left").select("file", "start", F.coalesce("then", "leaves").alias("leaves")), "warc_steps")
    ends = single.join(reached.withColumnRenamed("entry", "start"), ["file", "start"]).groupBy("file").agg(F.max("leaves").alias("end"))
    broken = spark.read.parquet(f"{folder}/index").join(ends, "file", "left").where(~F.col("end").eqNullSafe(F.col("size"))).first()
    if broken:
        raise ValueError(f"{folder}/{broken['file']}: the records end at byte {broken['end']} of {broken['size']}")
    return reached


def read_warc(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of a folder that `write_warc` made, each once.

    Returns ``key``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` of the full payload (of a revisit: as its HTTP header has it)
    and, if asked for, ``payload`` (null for revisits).  A response whose payload
    doesn't match its digest raises an error.
    """
    schema = pa.schema([
        ("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), *([("payload", pa.binary())] if with_payload else []),
    ])
    page = re.compile(r"<urn:page:(-?[0-9]+)>")

    def parse(head: bytes, block: bytes) -> dict:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block.partition(END)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        kind = fields["WARC-Type"]
        if kind == "response" and payload_digest(payload) != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
        number = {name: page.fullmatch(fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")}
        own, other = (int(m[1]) if m else None for m in number.values())
        return {
            "key": own, "url": fields["WARC-Target-URI"], "record_type": kind, "refers_to": other, "payload_digest": digest,
            "payload_bytes": int(LENGTH.search(http + END)[1]), "payload": payload if kind == "response" else None,
        }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            end = min(row["entry"] // part_bytes * part_bytes + part_bytes, row["size"])
            with store.open_input_file(f"{root}/{row['file']}") as file:
                file.seek(row["entry"])
                at, rows, held = row["entry"], [], 0
                buffer = memoryview(file.read(end - at + HEADER_BYTES))
                first = at
                while at < end:
                    data = bytes(buffer[at - first : at - first + HEADER_BYTES])
                    while (head := data.find(END)) < 0:
                        if at + len(data) >= row["size"]:
                            raise ValueError(f"{row['file']}: the header at byte {at} has no end")
                        data = file.read_at(min(2 * len(data), row["size"] - at), at)
                    size = int(LENGTH.search(data, 0, head + 2)[1])
                    begin = at + head + len(END)
                    block = bytes(buffer[begin - first : begin - first + size])
                    if len(block) < size:
                        block = file.read_at(size, begin)
                    rows.append(parse(data[:head], block))
                    held += size
                    at = begin + size + len(END)
                    if held > PART_BYTES // 4 or at >= end:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0

    sizes = spark.read.parquet(f"{folder}/index")
    entries = part_entries(spark, folder, part_bytes).join(sizes, "file")
    types = "key long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long" + ", payload binary" * with_payload
    return entries.repartition(max(1, entries.count())).mapInArrow(read, types)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages' archives and return what reading them back gives for each page."""
    folder = write_warc(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
    found = read_warc(spark, folder, with_payload=False)
    return found.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
