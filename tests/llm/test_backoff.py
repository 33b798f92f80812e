"""The backoff model against one that follows the definition, with plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopseg.llm.backoff import pack, score_texts, unpack

START, END = "<start>", "<end>"


def tokens_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in lower).split(" ") if w] + [END]


def history(tokens: list[str], i: int, n: int) -> tuple[str, ...]:
    return tuple(([START] + tokens[:i])[-(n - 1) :]) if n > 1 else ()


def kept_share(r: int, seen: Counter) -> float:
    """Good-Turing discount of a count, or half an occurrence less where that isn't between 0 and 1."""
    if r > 5:
        return 1.0
    if seen[1] and seen[r]:
        common = 6 * seen[6] / seen[1]
        if common < 1 and 0 < (share := ((r + 1) * seen[r + 1] / (r * seen[r]) - common) / (1 - common)) < 1:
            return share
    return (r - 0.5) / r


class SlowModel:
    def __init__(self, texts: list[list[str]], order: int) -> None:
        self.counts = [Counter((history(t, i, n), t[i]) for t in texts for i in range(len(t))) for n in range(1, order + 1)]
        self.words = sorted({word for _, word in self.counts[0]})
        self.seen = [Counter(c.values()) for c in self.counts]
        self.total = [Counter() for _ in self.counts]
        self.after: list[dict] = [{} for _ in self.counts]
        for total, after, counts in zip(self.total, self.after, self.counts):
            for (before, word), c in counts.items():
                total[before] += c
                after.setdefault(before, []).append(word)

    def probability(self, word: str | None, before: tuple[str, ...], n: int) -> float:
        """``word`` None stands for all unknown words together."""
        followers = self.after[n - 1].get(before)
        if followers is None:
            return self.probability(word, before[1:], n - 1) if n > 1 else 1.0
        total = self.total[n - 1][before]
        kept = {w: kept_share(c := self.counts[n - 1][before, w], self.seen[n - 1]) * c for w in followers}
        if sum(kept.values()) > total - 1e-9 * total:
            total += 1
        if word in kept:
            return kept[word] / total
        left = 1 - sum(kept.values()) / total
        if n == 1:
            return left
        return left * self.probability(word, before[1:], n - 1) / (1 - sum(self.probability(w, before[1:], n - 1) for w in followers))


def made_up_texts(n: int, words: int) -> list[str | None]:
    """Invented texts whose words differ much in how common they are."""
    chance = random.Random(words)
    texts = [" ".join(f"W{int(words ** chance.random())}" for _ in range(chance.randrange(60))) for _ in range(n)]
    return [None, "", " \n", "One", "é É\x0bİ", *texts, texts[0], "a " * 300, "b b b b b b b b"]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("words", [5, 400])
def test_scores_by_definition(spark, order, words):
    texts = made_up_texts(150, words)
    rows = [(i, t, None if i == 3 else i % 4 != 1, i, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, train boolean, _learn int, TEXT int").repartition(5)
    model = SlowModel([tokens_of(t) for _, t, train, *_ in rows if train], order)
    total, distinct = sum(model.counts[0].values()), len(model.words)
    for tokens in (tokens_of(texts[7]), tokens_of(texts[9])):
        for i in range(min(5, len(tokens))):
            chances = [model.probability(w, history(tokens, i, order), order) for w in [*model.words, None]]
            assert sum(chances) == pytest.approx(1)
    found = score_texts(docs, F.col("train"), order).collect()
    assert len(found) == len(texts)
    for row in found:
        tokens = tokens_of(texts[row.doc_id])
        counts = [model.counts[0][(), t] for t in tokens]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(c > 0 for c in counts), total)
        assert row.base_score == pytest.approx(sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in counts))
        own = sum(math.log10(model.probability(t if c else None, history(tokens, i, order), order)) for i, (t, c) in enumerate(zip(tokens, counts)))
        assert row.score == pytest.approx(own, rel=1e-9)


def test_nothing_to_learn_from_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert [(r.n_known, r.train_tokens, r.score) for r in score_texts(docs, F.lit(False)).collect()] == [(0, 0, 0.0)] * 3
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_packed_arrays_come_back():
    import numpy as np

    for values in (np.array([], np.int64), np.array([1, -5, 2**62]), np.array([0.1, math.inf]), np.array([7], np.int32)):
        assert (unpack(pack(values), values.dtype) == values).all()
