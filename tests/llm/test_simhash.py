"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from shopseg.llm.components import components
from shopseg.llm.simhash import near_fingerprints, one_of_each_group, simhash, simhash_groups


def slow_simhash(text: str, n: int) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values: list[int], max_bits: int) -> dict[int, int]:
    """Smallest reachable value of each value."""
    root = {v: v for v in values}
    moved = True
    while moved:
        moved = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], moved = root[b], True
    return root


@pytest.mark.parametrize("text", ["", " \n", "One", "one two three", "A b C d é É f\tg\x0bh i", "x " * 50, "İ y z w v u t"])
def test_fingerprint_by_definition(text):
    assert simhash(text, 4) == slow_simhash(text, 4)


@pytest.mark.parametrize("max_bits", [1, 4, 5])
@pytest.mark.parametrize("crowd", [3, 4096])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowd):
    chance = random.Random(max_bits)
    values = set()
    for _ in range(12):  # made-up clusters of close fingerprints
        centre = chance.getrandbits(64)
        for _ in range(12):
            flips = sum(1 << b for b in chance.sample(range(64), chance.randint(0, 5)))
            values.add((centre ^ flips) - (1 << 63))
    values = sorted(values)
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"), max_bits, crowd)
    found = {r.node: r.root for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == slow_groups(values, max_bits)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    rows = components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.root for r in rows} == {5, 100, 200}
    assert all(r.root == (100 if 100 <= r.node < 170 else 5 if r.node < 100 else 200) for r in rows)


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text, "a", 1), (9, text, "b", 1), (9, text, "b", 1), (4, None, "c", 1), (5, " ", "d", 1), (None, text + " end", "e", 1), (8, "alone", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, `TEXT` int")
    found = simhash_groups(docs, 4, 4).collect()
    assert len(found) == len(rows)
    names = {(r.doc_id, r.component_id) for r in found}
    assert {(3, 3), (9, 3), (4, 4), (5, 4), (8, 8)} <= names
    kept = one_of_each_group(docs.select("doc_id", "fingerprint"), simhash_groups(docs, 4, 4))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 8]


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string"), 4, 4).collect() == []
