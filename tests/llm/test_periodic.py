"""Runs against a brute-force search that follows the definition."""

from __future__ import annotations

import hashlib
import random

from shopseg.llm.periodic import periodic_runs, run_digests


def slow_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period that has no smaller one."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(6, 4 * q):
                stretch = words[i : i + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def slow_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    """Invented word lists: plain, with repeats of many periods, side by side and inside each other."""
    chance = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a\x0bb\fa\tb a b a b", "é é " * 9, "a b " * 40 + "a a " * 9]
    for letters in ("ab", "abc", "abcdefghij"):
        for _ in range(25):
            words: list[str] = []
            while len(words) < chance.choice([20, 90, 400]):
                piece = [chance.choice(letters) for _ in range(chance.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 33, 60]))]
                times = chance.choice([1, 1, 2, 3, 4, 5, 9])
                words += (piece * times)[: len(piece) * times - chance.randrange(len(piece))]
            texts.append(" ".join(words))
    inner = ["x", "y"] * 6 + ["z"]
    return [*texts, " ".join(inner * 5), " ".join(inner * 5), " ".join(str(i % 700) for i in range(2900))]


def test_runs_and_collapsed_texts_by_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "odd", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, KEY int").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in text or "").split(" ") if w]
        runs = slow_runs(words)
        assert [tuple(run) for run in rows[i].runs] == runs, text
        assert rows[i].collapsed == slow_collapse(words, runs)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        milli = 1000 * best[1] // best[2] if runs else None
        listed = "".join(f"{start},{length},{q}\n" for start, length, q in runs)
        assert digests[i][1:7] == (len(runs), *best, milli, hashlib.sha256(listed.encode()).hexdigest())
        assert digests[i].collapsed_sha256 == hashlib.sha256(slow_collapse(words, runs).encode()).hexdigest()


def test_empty_table_and_a_very_long_text(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(str(i) for i in range(5000)) + " a" * 300_000 + " " + " ".join(f"w{i % 30_000}" for i in range(130_000))
    row = periodic_runs(spark.createDataFrame([(None, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row.runs] == [(5000, 300_000, 1), (305_000, 130_000, 30_000)]
    assert len(row.collapsed.split()) == 5000 + 1 + 30_000
