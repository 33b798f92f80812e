"""Sampled segmentations: exact round trip, all segmentations of short words, and their frequencies."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from shopseg.llm.segmentations import Lattice, Pieces, decode, sample_block, sample_segmentations


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model) -> Pieces:
    return Pieces(model)


def all_segmentations(pieces: Pieces, unit: str) -> dict[tuple[int, ...], float]:
    """Every segmentation with its probability, by trying all pieces."""
    known = {pieces.model.id_to_piece(i): i for i in range(259, pieces.model.get_piece_size())}
    score = {i: s for i, s in zip(pieces.node_id.tolist(), pieces.node_score.tolist()) if i >= 0}

    def after(at: int) -> list[tuple[tuple[int, ...], float]]:
        if at == len(unit):
            return [((), 0.0)]
        return [((known[w], *rest), score[known[w]] + p) for end in range(at + 1, len(unit) + 1) if (w := unit[at:end]) in known for rest, p in after(end)]

    found = dict(after(0))
    total = np.logaddexp.reduce(list(found.values()))
    return {k: p - total for k, p in found.items()}


def test_a_short_word_gives_each_segmentation_once(pieces):
    expected = all_segmentations(pieces, "▁thing")
    found = sample_block(Lattice(pieces), ["thing"], [7], len(expected) + 5)[0]
    assert {tuple(ids.tolist()) for ids, _, _ in found} == set(expected)
    assert len(found) == len(expected)
    for ids, log_prob, _ in found:
        assert log_prob == pytest.approx(expected[tuple(ids.tolist())], abs=1e-4)


def test_samples_follow_their_probabilities(pieces):
    expected = all_segmentations(pieces, "▁and")
    n = 4000
    found = sample_block(Lattice(pieces), ["and"] * n, list(range(n)), 2)
    first, second = (Counter(tuple(f[i][0].tolist()) for f in found) for i in (0, 1))
    for ids, log_prob in expected.items():
        p = np.exp(log_prob)
        assert first[ids] / n == pytest.approx(p, abs=0.03)
        next_ = sum(np.exp(q) * p / (1 - np.exp(q)) for other, q in expected.items() if other != ids)
        assert second[ids] / n == pytest.approx(next_, abs=0.03)
    # Weighted by inclusion, samples count each segmentation once on average.
    assert np.mean([sum(np.exp(p) / q for _, p, q in f) for f in found]) == pytest.approx(1, abs=0.05)


def test_units_have_all_probability(pieces):
    lattice = Lattice(pieces)
    for units in (["▁some", "▁▁words", "▁日本\n"], ["x" * 3000, "▁some"]):
        assert [lattice.number[u] for u in units] == [list(lattice.number).index(u) for u in units]
        lattice.learn()
    share = np.exp(lattice.log_share)
    assert len(lattice.firsts) == 5 + 7 + 4 + 3000
    assert np.allclose(np.add.reduceat(share, lattice.firsts), 1)
    assert np.allclose(share + np.exp(lattice.log_left), 1)


def test_every_sample_is_decoded_and_compared(spark, model):
    # The last text holds the sign that stands for a blank in pieces, so it decodes to another text.
    texts = ["Two  words\n\nand é 日本 𝄞 ", None, "", " ", "a", "one▁two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in decode(sample_segmentations(docs, model), model).collect():
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
        assert r.round_trip == (r.decoded == (texts[r.doc_id] or "")) == (r.doc_id != 5)


def test_decoding_equals_the_models(pieces):
    chance = np.random.default_rng(3)
    words = [i for i in range(pieces.model.get_piece_size()) if not (pieces.model.is_byte(i) or pieces.model.is_control(i) or pieces.model.is_unknown(i))]
    ids = [chance.choice(words, n).astype(np.int32) for n in (0, 1, 2, 50, 0, 3000)] + [pieces.byte_ids[list("é日𝄞".encode())]]
    assert [d.decode() for d in pieces.decode(ids)] == [pieces.model.decode(x.tolist()) for x in ids]


def test_round_trip_and_odd_rows(spark, model):
    texts = ["Two  words\n\nand é 日本 𝄞 ", None, "", " ", "a", "again and again " * 2000, "z" * 50000, "Two  words\n\nand é 日本 𝄞 "]
    rows = [(i if i < 7 else 0, t, "made-up", 1) for i, t in enumerate(texts)] + [(None, "no key", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, sample int")
    found = decode(sample_segmentations(docs, model, samples=3), model).collect()
    by_key: dict = {}
    for r in found:
        by_key.setdefault(r.doc_id, []).append(r)
        assert r.decoded == (dict((i, t) for i, t, *_ in rows[:7]) | {None: "no key"}).get(r.doc_id, "") or (r.doc_id == 1 and r.decoded == "")
        assert 0 < r.inclusion <= 1
    assert len(by_key[0]) == 6 and len({tuple(r.ids) for r in by_key[0]}) == 3
    assert len(by_key[1]) == len(by_key[2]) == 1
    assert len({tuple(r.ids) for r in by_key[5]}) == 3
    assert sample_segmentations(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
