"""Secrets in texts, told from copied examples by who else has them.

A task finds two things in each text: what fixed patterns report (an assigned
password or key, an access key id, a long hexadecimal number), and further
candidates, long mixed runs of letters and digits.  The whole corpus then
decides on the candidates: a value that many repositories of many owners share is
an example people copied, any other looks live.  A passage that was copied as a
whole, with its document or alone, counts once, wherever its copies are.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import by_position, pick, read_documents, text_blocks, texts_of
from shopseg.sources.storage import materialize

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "owned")
#: A value in more repositories and with more owners than this is a copied example.
MOST_REPOSITORIES = 3
MOST_OWNERS = 2
#: Characters on each side of a value that make its passage.
AROUND = 50
REDACTED = "[secret]"

_MIXED = (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]"))


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (index in `KINDS`), end and value of what the fixed patterns report."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long runs with digits, small and capital letters that no fixed pattern covers; ``known`` is in order."""
    starts, covered = [s for s, *_ in known], list(accumulate((e for _, _, e, _ in known), max))
    found = []
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if not (before and covered[before - 1] > m.start()) and all(p.search(m[0]) for p in _MIXED):
            found.append((m.start(), 3, m.end(), m[0]))
    return found


def passage(text: str, start: int, end: int) -> bytes:
    """Digest of the text around a span."""
    return hashlib.sha256(f"{text[max(0, start - AROUND) : start]}\0{text[end : end + AROUND]}".encode()).digest()[:16]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()), ("passage", pa.binary())])
    for block in text_blocks(batches):
        spans = []
        for text in texts_of(block):
            known = pattern_spans(text)
            spans.append([
                {"start": s, "kind": k, "end": e, "value": hashlib.sha256(v.encode()).digest()[:16], "passage": passage(text, s, e)}
                for s, k, e, v in sorted(known + candidate_spans(text, known))
            ])
        yield pa.RecordBatch.from_arrays(
            [block.column(c) for c in ("key", "text_hash", "repository", "owner")] + [pa.array(spans, pa.list_(span))],
            names=["key", "text_hash", "repository", "owner", "spans"],
        )


def value_owners(found: DataFrame) -> DataFrame:
    """How many repositories and owners have each value, apart from copies.

    Of a passage's copies one counts, drawn by hash, so that different passages
    that all have copies everywhere still count for different owners.  Where
    little or nothing surrounds a value, like surroundings are copies too, so
    they never make it an example.  A value's repeats collapse before they are
    shuffled, so a value in a third of all documents is as light as any other.
    A null owner or repository counts as one of its own.
    """
    held = found.select(
        "value", F.coalesce(F.concat(F.lit("="), "repository"), F.lit("")).alias("repository"),
        F.coalesce(F.concat(F.lit("="), "owner"), F.lit("")).alias("owner"), "passage",
    )
    drawn = F.min(F.struct(F.xxhash64("passage", "owner").alias("turn"), "owner", "repository")).alias("drawn")
    places = held.groupBy("value", "passage").agg(drawn).select("value", "drawn.repository", "drawn.owner").distinct()
    repositories = places.select("value", "repository").distinct().groupBy("value").agg(F.count("*").alias("n_repositories"))
    owners = places.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("n_owners"))
    return repositories.join(owners, "value")


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str | None = None, owner: str = "source",
    most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES,
) -> DataFrame:
    """Secrets of every row; without a column ``repository``, each key is a repository of its own.

    Returns ``key``, ``text_hash`` (Spark's ``xxhash64`` of the text), ``n_assign``, ``n_access``, ``n_hex``, ``n_owned``, ``n_live`` and
    ``n_example`` (values in more than ``most_repositories`` repositories and with more than ``most_owners`` owners are examples, others live)
    and ``spans``: an array of ``start``, ``kind``, ``end`` (characters, end
    exclusive), ``n_repositories`` and ``n_owners`` in order.  Pattern matches
    always stay; a further candidate is a span of kind ``owned`` only if live.
    A null text is empty.
    """
    rows = pick(docs, key=key, text=text, repository=repository or key, owner=owner)
    rows = rows.select("key", "text", F.xxhash64("text").alias("text_hash"), *[F.col(c).cast("string").alias(c) for c in ("repository", "owner")])
    kind = rows.schema["key"].dataType.simpleString()
    scanned = rows.mapInArrow(
        _scan, f"key {kind}, text_hash long, repository string, owner string, spans array<struct<start:bigint,kind:int,end:bigint,value:binary,passage:binary>>"
    )
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    found = scanned.select("row", "repository", "owner", F.inline("spans"))
    judged = found.join(value_owners(found), "value").withColumn(
        "live", (F.col("n_owners") <= most_owners) | (F.col("n_repositories") <= most_repositories)
    )
    span = F.struct("start", "kind", "end", "n_repositories", "n_owners")
    # One text's spans come together, nothing wider.
    by_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("live") | (F.col("kind") < 3), span))).alias("spans"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"),
    )
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    none = F.array().cast(by_row.schema["spans"].dataType)
    return scanned.select("key", "text_hash", "row").join(by_row, "row", "left").select(
        "key", "text_hash", F.coalesce("spans", none).alias("spans"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")]
    ).select(F.col("key").alias(key), "text_hash", *counts, "n_live", "n_example", "spans")


def span_text(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end`` with commas between."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def blank_out(text: str, starts: list[int], ends: list[int], mark: str) -> str:
    """``text`` with ``mark`` in place of each span; spans are in order of their starts, overlapping ones become one mark."""
    pieces, at = [], 0
    for start, end in zip(starts, ends):
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text", mark: str = REDACTED) -> DataFrame:
    """``docs`` with each of the secrets' spans replaced by ``mark``; overlapping spans become one mark.

    ``secrets`` comes from `find_secrets` over the same rows.  Only texts with
    secrets leave the JVM.  Other columns of ``docs`` may have any names.
    """

    @F.pandas_udf("string")
    def blanked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else blank_out(t, s.tolist(), e.tolist(), mark) for t, s, e in zip(texts, starts, ends)], dtype=object)

    held = secrets.where(F.size("spans") > 0).select(F.col(key).alias("key"), "text_hash", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")).distinct()
    own_key, own_text = (f"_{docs.columns.index(c)}" for c in (key, text))
    joined = by_position(docs).join(held, F.col(own_key).eqNullSafe(F.col("key")) & (F.xxhash64(own_text) == F.col("text_hash")), "left")
    joined = joined.withColumn(own_text, F.coalesce(blanked(F.when(F.col("starts").isNotNull(), F.col(own_text)), "starts", "ends"), own_text))
    return joined.drop("key", "text_hash", "starts", "ends").toDF(*docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents; each is a repository of its own, owned by its source."""
    found = find_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode(span_text(base), "UTF-8"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"), "n_owned", "n_live", "n_example",
    )
