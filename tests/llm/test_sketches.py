"""Sketch estimates against exact shingle sets, and the order of next rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopseg.llm.sketches import containment, distinct_shingles, edited_likeness, merge, resemblance, shingle_hashes, sketch


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randint(0, 9999)}" for _ in range(n)]


def shingles(text: str) -> set[str]:
    found = text.lower().split()
    return {" ".join(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


@pytest.mark.parametrize("shared", [0, 300, 900])
def test_estimates_match_exact_sets(spark, shared):
    a = " ".join(words(1, 1000))
    b = " ".join(words(1, 1000)[:shared] + words(2, 600))
    x, y = shingles(a), shingles(b)
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        *[sketch(shingle_hashes(F.col(c)), 512).alias(c) for c in "ab"]
    ).select(
        resemblance(F.col("a"), F.col("b"), 512).alias("r"), containment(F.col("a"), F.col("b"), 512).alias("c"),
        distinct_shingles(F.col("a"), 512).alias("n"), distinct_shingles(merge(F.col("a"), F.col("b"), 512), 512).alias("m"),
    ).first()
    assert row.r == pytest.approx(len(x & y) / len(x | y), abs=0.08)
    assert row.c == pytest.approx(len(x & y) / len(x), abs=0.12)
    assert row.n == pytest.approx(len(x), rel=0.15)
    assert row.m == pytest.approx(len(x | y), rel=0.15)


@pytest.mark.parametrize("keys", [[1], [5, 9], list(range(40)), [2**62, 2**62 + 1, 2**62 + 2, -5, 0, 7]])
def test_edited_text_takes_from_the_next_lower_key(spark, keys):
    text = {k: " ".join(words(k, 5 + i % 7)) + " é𝄞" for i, k in enumerate(keys)}
    docs = spark.createDataFrame([(k, text[k]) for k in keys], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in edited_likeness(docs).collect()}
    down = sorted(keys, reverse=True)
    for here, then in zip(down, down[1:] + down[:1]):
        own, n = text[here], len(text[here])
        edited = own[: n - n // 3] + text[then][: n // 3]
        assert found[here].n_chars == n
        assert found[here].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[here].near_edited == pytest.approx(len(shingles(own) & shingles(edited)) / len(shingles(own) | shingles(edited)))


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "Same text here", 1), (3, "Same text here", 1), (None, "same  text\nhere ", 1), (4, "x " * 30000, 1)]
    found = edited_likeness(spark.createDataFrame(rows, "doc_id long, text string, sketch int")).collect()
    assert len(found) == len(rows)
    assert len({r.fingerprint for r in found}) == 3
    assert all(0 <= x <= 1 for r in found for x in (r.near_edited, r.near_next))
    assert edited_likeness(spark.createDataFrame([], "doc_id long, text string")).collect() == []
