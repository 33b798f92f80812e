"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints within ``max_bits`` differing bits are linked; documents joined by
links, directly or through others, form a group.  The fingerprint is cut into
segments so few that two linked fingerprints agree in one of them but for two
bits.  Every fingerprint enters each segment's table under all values at most
one bit away from its own: fingerprints two bits apart meet there.  Whoever
meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import by_position, pick, read_documents, text_blocks, texts_of
from shopseg.llm.components import components
from shopseg.sources.storage import materialize

#: Distinct fingerprints under one table value that a task compares with each other.
CROWD = 4096
ROWS_AT_A_TIME = 256


def simhash(text: str, words_in_shingle: int, seed: int = 42) -> int:
    """64-bit fingerprint of a text; a bit is set if more than half of the shingle hashes have it.

    Letters A-Z are lower-cased and words are what ASCII white space separates.
    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends - 1).tolist()[min(words_in_shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_in_shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``bits``, the fingerprint as a signed long, of every row; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bits = np.array([simhash(t, words_in_shingle) for t in texts_of(block)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(bits)], names=["key", "bits"])

    rows = pick(docs, key=key, text=text).withColumn("key", F.col("key").cast("long"))
    return rows.mapInArrow(count, "key long, bits long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: two values ``max_bits`` apart differ by two bits at most in one."""
    n = max_bits // 3 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``bits`` which are connected: from the first of each group to the others."""
    roots, members, left = [], [], bits
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(front), ROWS_AT_A_TIME):
                near |= (_distance(front[i : i + ROWS_AT_A_TIME, None], left[None]) <= max_bits).any(axis=0)
            front, left = left[near], left[~near]
            roots.append(np.full(len(front), root, np.int64))
            members.append(front)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *roots]), np.concatenate([none, *members])


def _compare(max_bits: int, crowd: int):
    """Task that links fingerprints under the same table value.

    Rows arrive sorted by segment and value.  Values with more than ``crowd``
    fingerprints come out as they are, with their segment, for `_crowded_links`.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("segment", pa.int32())])

    def made(a: np.ndarray, b: np.ndarray, segment: np.ndarray | None = None) -> pa.RecordBatch:
        kind = pa.nulls(len(a), pa.int32()) if segment is None else pa.array(segment, pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), kind], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        crowded = None
        for batch in _then_none(batches):
            if batch is not None:
                new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
                held = np.concatenate([held, new], axis=1)
            if not held.shape[1]:
                continue
            first = np.concatenate([[0], np.flatnonzero((np.diff(held[:2], axis=1) != 0).any(axis=0)) + 1])
            if crowded is not None and (held[0, 0], held[1, 0]) == crowded:
                end = first[1] if len(first) > 1 else held.shape[1]
                yield made(held[2, :end], held[1, :end], held[0, :end])
                held, first = held[:, end:], first[1:] - end
                if not held.shape[1]:
                    continue
            done = held.shape[1] if batch is None else first[-1]
            ends = np.concatenate([first[1:], [held.shape[1]]])
            whole = ends <= done
            sizes = (ends - first)[whole]
            pairs = first[whole][sizes == 2]
            a, b = held[2, pairs], held[2, pairs + 1]
            near = _distance(a, b) <= max_bits
            found = [(a[near], b[near])]
            for start, size in zip(first[whole][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if size > crowd:
                    part = slice(start, start + size)
                    yield made(held[2, part], held[1, part], held[0, part])
                else:
                    found.append(_spanning_links(held[2, start : start + size], max_bits))
            yield made(np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]))
            held = held[:, done:]
            if held.shape[1] > crowd:
                crowded = (held[0, 0], held[1, 0])
                yield made(held[2], held[1], held[0])
                held = held[:, :0]

    return compare


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _crowded_links(rows: DataFrame, max_bits: int) -> DataFrame:
    """Links within table values that too many fingerprints share.

    Two fingerprints up to ``max_bits`` apart have a value halfway between them.
    Each fingerprint enters under every value up to half that distance away, and
    all that meet are linked to the smallest.  A halfway value has a bounded
    number of neighbours, so no group grows with the data.
    """
    inner, outer = max_bits // 2, -(-max_bits // 2)
    parts = []
    for i, (first, width) in enumerate(segments(max_bits)):
        own = ((1 << width) - 1) << first
        free = [b for b in range(64) if not first <= b < first + width]
        flips = [(_signed(sum(1 << b for b in c)), n) for n in range(outer + 1) for c in combinations(free, n)]
        masks = rows.sparkSession.createDataFrame(flips, "flip long, flipped int")
        here = rows.where(F.col("segment") == i).withColumn(
            "moved", F.bit_count(F.col("a").bitwiseAND(F.lit(_signed(own))).bitwiseXOR(F.col("b")))
        )
        # The masks depend on max_bits alone: some hundreds of rows for each fingerprint.
        near = here.join(F.broadcast(masks), F.col("moved") + F.col("flipped") <= outer)
        parts.append(near.select(
            "a",
            (F.col("moved") + F.col("flipped")).alias("away"),
            F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(_signed(~own & (2**64 - 1)))).bitwiseOR(F.col("b")).alias("middle"),
        ))
    met = parts[0]
    for part in parts[1:]:
        met = met.unionAll(part)
    lowest = met.where(F.col("away") <= inner).groupBy("middle").agg(F.min("a").alias("low"))
    return met.join(lowest, "middle").where("a <> low").select(F.col("a"), F.col("low").alias("b")).distinct()


def near_fingerprints(distinct: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``bits``, no repeats) in the same group."""
    entries = []
    for i, (first, width) in enumerate(segments(max_bits)):
        own = _signed(((1 << width) - 1) << first)
        entries += [(i, own, _signed(flip)) for flip in (0, *(1 << b for b in range(first, first + width)))]
    table = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(own).alias("own"), F.lit(flip).alias("flip")) for i, own, flip in entries])
    entered = distinct.select("bits", F.explode(table).alias("e")).select(
        F.col("e.segment").alias("segment"),
        F.col("bits").bitwiseXOR(F.col("e.flip")).bitwiseAND(F.col("e.own")).alias("value"),
        "bits",
    )
    compared = entered.repartition("segment", "value").sortWithinPartitions("segment", "value").mapInArrow(
        _compare(max_bits, crowd), "a long, b long, segment int"
    )
    found = materialize(compared, "near")
    links = found.where("segment is null").select("a", "b")
    crowded = found.where("segment is not null")
    return links.unionAll(_crowded_links(crowded, max_bits)) if crowded.take(1) else links


def simhash_groups(
    docs: DataFrame, words_in_shingle: int, max_bits: int, key: str = "doc_id", text: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Fingerprint and group of every row: ``key``, ``fingerprint`` (16 hexadecimal digits), ``component_id``.

    The group is named by its smallest key, the row's own if it is alone; keys
    must be whole numbers.  Repeated rows are all kept.  A null key takes no
    part in naming; a group with null keys only has a null name.
    """
    prints = materialize(fingerprints(docs, words_in_shingle, key, text), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("key").alias("low")), "distinct")
    roots = components(near_fingerprints(distinct.select("bits"), max_bits, crowd))
    placed = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "low", F.coalesce("root", "bits").alias("root"))
    names = placed.groupBy("root").agg(F.min("low").alias("name"))
    named = placed.join(names, "root").select("bits", "name")
    return prints.join(named, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("name").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, groups: DataFrame, key: str = "doc_id", order: str | None = None) -> DataFrame:
    """The first row of each group by ``order``, or else by ``key``; of rows that repeat both, one stays.

    Other columns of ``docs`` may have any names.
    """
    own_key, own_order = (f"_{docs.columns.index(c)}" for c in (key, order or key))
    rows = by_position(docs)
    ranks = rows.select(F.col(own_key).alias("name"), F.col(own_order).alias("rank")).distinct()
    members = groups.select(F.col(key).alias("member"), "component_id")
    firsts = members.join(ranks, F.col("member") == F.col("name")).groupBy("component_id").agg(F.min(F.struct("rank", "name")).alias("first"))
    names = firsts.select("first.name")
    return rows.join(names, F.col(own_key) == F.col("name"), "left_semi").dropDuplicates(sorted({own_key, own_order})).toDF(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: shingles of four words, up to four differing bits."""
    return simhash_groups(read_documents(spark, data_dir), words_in_shingle=4, max_bits=4)
