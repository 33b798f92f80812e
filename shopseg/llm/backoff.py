"""Katz backoff language model over words, learnt from one part of a table and scoring all of it.

Texts are packed into blocks of tokens.  A block asks for the corpus counts of
its distinct n-grams, hashed and cut into parts of the hash range: every part
adds up what all blocks have and answers each of them.  In the same way the
backoff weight of a history is found from the n-grams that follow it, each of
which one block reports.  The answers are tables partitioned by block, so a
block reads its own few and nothing is sent to everyone.

A seen n-gram has its count, discounted after Good and Turing, over its
history's count.  An unseen one has the history's backoff weight times the
probability of the n-gram that is one word shorter.  The weight is what the
discounts leave, over what the shorter n-grams give to words not seen after
the history, so the probabilities after each history add up to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import open_store, pick, read_documents, shared_folder, text_blocks
from shopseg.sources.storage import materialize

ORDER = 2
#: Counts above this one are trusted as they are.
LARGEST_DISCOUNTED = 5
#: Tokens of a block; a longer text is a block of its own.
BLOCK_TOKENS = 2_000_000

END = b""
START_HASH = np.uint64(0)
_STEP_A, _STEP_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_ASKED = "n int, part int, block long, keys binary, numbers binary"
_ANSWERED = "n int, part int, block long, numbers binary"


def pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of an array, with bytes of the same rank side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def discounts(seen: np.ndarray) -> np.ndarray:
    """Share of its count that an n-gram keeps, for counts 0 to 5 and all above.

    ``seen[r - 1]`` is how many n-grams occur r times.  Where these numbers
    give no share between 0 and 1, as in small corpora, half an occurrence is taken off.
    """
    kept = np.ones(LARGEST_DISCOUNTED + 2)
    kept[0] = 0
    common = (LARGEST_DISCOUNTED + 1) * seen[LARGEST_DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, LARGEST_DISCOUNTED + 1):
        share = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) if seen[r - 1] and common < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


@dataclass
class Level:
    """The distinct n-grams of a block for one n, in the order of their hashes."""

    hashes: np.ndarray
    of_token: np.ndarray  # each token's n-gram
    token: np.ndarray  # a token of each n-gram
    history: np.ndarray  # each n-gram's history: 0 for the text's start, else 1 + the shorter n-gram


def levels(tokens: np.ndarray, words: np.ndarray, starts: np.ndarray, order: int) -> list[Level]:
    """The n-grams that end at each token, for n from 1 to ``order``; histories stop at the text's start."""
    found = [Level(words, tokens, np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for _ in range(order - 1):
        shorter = found[-1]
        before = np.concatenate([[0], shorter.of_token[:-1] + 1])
        before[starts] = 0
        pairs, token, of_token = np.unique(before * len(words) + tokens, return_index=True, return_inverse=True)
        history = pairs // len(words)
        mixed = np.concatenate([[START_HASH], shorter.hashes])[history] * _STEP_A
        mixed = ((mixed ^ (mixed >> np.uint64(32))) + words[pairs % len(words)]) * _STEP_B
        by_hash = np.argsort(mixed)
        rank = np.empty(len(by_hash), np.int64)
        rank[by_hash] = np.arange(len(by_hash))
        found.append(Level(mixed[by_hash], rank[of_token], token[by_hash], history[by_hash]))
    return found


def token_blocks(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Texts as numbers, many to a row: ``keys``, ``learn``, the texts' token counts, the word hashes and the tokens."""
    rows = pick(docs.withColumn("_learn", learn), key=key, text=text, learn="_learn")
    kind = rows.schema["key"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        numbers: dict[bytes, int] = {END: 0}
        held: list[pa.RecordBatch] = []
        tokens: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], np.uint64)
            by_hash = np.argsort(hashes)
            rank = np.empty(len(by_hash), np.int32)
            rank[by_hash] = np.arange(len(by_hash))
            keys = pa.concat_arrays([b.column("key") for b in held])
            marks = pa.concat_arrays([b.column("learn") for b in held])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            packed = (np.array([len(t) for t in tokens]), np.diff(hashes[by_hash], prepend=np.uint64(0)), rank[np.concatenate(tokens)])
            columns = [pa.array([(part << 32) + made]), whole(keys), whole(marks), *[pa.array([pack(x)], pa.binary()) for x in packed]]
            return pa.RecordBatch.from_arrays(columns, names=["block", "keys", "learn", "sizes", "words", "tokens"])

        size = 0
        for batch in text_blocks(batches):
            held.append(batch)
            for value in pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist():
                tokens.append(np.array([*[numbers.setdefault(word, len(numbers)) for word in value.lower().split()], 0], np.int64))
                size += len(tokens[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                made += 1
                numbers, held, tokens, size = {END: 0}, [], [], 0
        if held:
            yield block()

    return rows.mapInArrow(build, f"block long, keys array<{kind}>, learn array<boolean>, sizes binary, words binary, tokens binary")


@dataclass
class Block:
    """One row of `token_blocks`, unpacked."""

    number: int
    keys: pa.Array
    learn: np.ndarray
    sizes: np.ndarray
    levels: list[Level]

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def _blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            sizes, tokens = unpack(batch.column("sizes")[i].as_py(), np.int64), unpack(batch.column("tokens")[i].as_py(), np.int32)
            words = np.cumsum(unpack(batch.column("words")[i].as_py(), np.uint64))
            learn = pc.fill_null(batch.column("learn")[i].values, False).to_numpy(zero_copy_only=False)
            found = levels(tokens.astype(np.int64), words, np.cumsum(sizes) - sizes, order)
            yield Block(batch.column("block")[i].as_py(), batch.column("keys")[i].values, learn, sizes, found)


def _questions(n: int, block: int, keys: np.ndarray, numbers: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Ascending keys and the numbers of each (one row or several), cut by part of the hash range."""
    cuts = np.searchsorted(keys, np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64))
    cuts = [0, *cuts.tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            row = {"n": [n], "part": [part], "block": [block], "keys": [pack(np.diff(keys[a:b], prepend=np.uint64(0)))], "numbers": [pack(numbers[..., a:b].ravel())]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())]))


def _answered(asked: pa.Table, answers: list[np.ndarray], summary: np.ndarray | None = None) -> pa.Table:
    """One answer to each question, and with block -1 the part's summary."""
    blocks, packed = asked.column("block").to_pylist(), [pack(a.ravel()) for a in answers]
    if summary is not None:
        blocks, packed = [*blocks, -1], [*packed, pack(summary)]
    n, part = (pa.array([asked.column(c)[0].as_py()] * len(blocks), pa.int32()) for c in ("n", "part"))
    return pa.table({"n": n, "part": part, "block": pa.array(blocks, pa.int64()), "numbers": pa.array(packed, pa.binary())})


def _count(asked: pa.Table) -> pa.Table:
    """Each n-gram's count in the corpus, doubled, and 1 more for the first block that has it to learn from.

    The summary has the numbers of n-grams that occur once, twice, ... up to 6 times, of all, and of occurrences.
    """
    asked = asked.sort_by("block")
    keys = [np.cumsum(unpack(k, np.uint64)) for k in asked.column("keys").to_pylist()]
    counts = np.concatenate([unpack(c, np.int64) for c in asked.column("numbers").to_pylist()])
    distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(own, counts, len(distinct)).astype(np.int64)
    answer = 2 * totals[own]
    learnt = np.flatnonzero(counts)[::-1]
    first = np.full(len(distinct), -1)
    first[own[learnt]] = learnt
    answer[first[first >= 0]] += 1
    seen = np.bincount(np.minimum(totals, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)[1:-1]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return _answered(asked, np.split(answer, cuts), np.array([*seen, (totals > 0).sum(), totals.sum()], np.int64))


def _weigh(asked: pa.Table) -> pa.Table:
    """Each history's backoff weight and count, from the sums over what follows it."""
    asked = asked.sort_by("block")
    keys = [np.cumsum(unpack(k, np.uint64)) for k in asked.column("keys").to_pylist()]
    sums = np.concatenate([unpack(s, np.float64).reshape(3, -1) for s in asked.column("numbers").to_pylist()], axis=1)
    distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
    kept, total, shorter = (np.bincount(own, s, len(distinct)) for s in sums)
    total = np.where(total - kept > 1e-9 * total, total, total + 1)  # without a discount, one more occurrence is left to the rest
    weight = np.where(kept > 0, (1 - kept / total) / np.maximum(1 - shorter, 1e-12), 1.0)
    return _answered(asked, np.split(np.stack([weight, total])[:, own], np.cumsum([len(k) for k in keys])[:-1], axis=1))


def _ask(blocks: DataFrame, questions: Callable, answer: Callable, name: str) -> str:
    """Folder with the answers, partitioned by block."""
    folder = shared_folder(blocks.sparkSession, name)
    answers = blocks.mapInArrow(questions, _ASKED).groupBy("n", "part").applyInArrow(answer, _ANSWERED)
    answers.repartition("block").write.mode("append").partitionBy("block").parquet(folder)
    return folder


def _read(folder: str, block: int, n: int, kind: type, rows: int = 1) -> np.ndarray:
    """The answers to a block's questions about n-grams, in the order of the hashes."""
    store, root = open_store(folder)
    table = pq.read_table(f"{root}/block={block}", filesystem=store, partitioning=None)
    own = table.filter(pc.equal(table.column("n"), n)).sort_by("part").column("numbers").to_pylist()
    return np.concatenate([unpack(x, kind).reshape(rows, -1) for x in own], axis=1)


@dataclass
class Model:
    """Where the counts and backoff weights lie, and the discounts of each n."""

    counts: str
    kept: list[np.ndarray]
    distinct: int
    total: int
    weights: list[str]
    unknown: float = 1.0

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their counts; all unknown words share what the discounts leave."""
        seen = self.kept[0][np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts
        return np.where(counts > 0, seen / self.total, self.unknown) if self.total else np.ones(len(counts))

    def of_tokens(self, block: Block, order: int) -> np.ndarray:
        """Probability of each token after at most ``order - 1`` tokens."""
        level = block.levels[order - 1]
        counts = _read(self.counts, block.number, order, np.int64)[0] >> 1
        if order == 1:
            return self.of_words(counts)[level.of_token]
        shorter = self.of_tokens(block, order - 1)
        weight, total = _read(self.weights[order - 2], block.number, order, np.float64, 2)
        seen = self.kept[order - 1][np.minimum(counts, LARGEST_DISCOUNTED + 1)] * counts / total[level.history]
        return np.where(counts[level.of_token] > 0, seen[level.of_token], weight[level.history][level.of_token] * shorter)


def fit(blocks: DataFrame, order: int) -> Model:
    """Count the n-grams of the texts to learn from and weigh their histories, shorter ones first."""
    parts = max(1, blocks.count())

    def counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, order):
            learn = np.repeat(block.learn, block.sizes)
            for n, level in enumerate(block.levels, 1):
                yield from _questions(n, block.number, level.hashes, np.bincount(level.of_token[learn], minlength=len(level.hashes)), parts)

    counts = _ask(blocks, counts_of, _count, "ngram_counts")
    sums = np.zeros((order, LARGEST_DISCOUNTED + 3), np.int64)
    for row in blocks.sparkSession.read.schema(_ANSWERED).parquet(counts).where("block = -1").collect():
        sums[row.n - 1] += unpack(row.numbers, np.int64)
    model = Model(counts, [discounts(seen) for seen in sums[:, :-2]], int(sums[0, -2]), int(sums[0, -1]), [])
    if model.total:
        left = sum((1 - model.kept[0][r]) * r * int(sums[0, r - 1]) for r in range(1, LARGEST_DISCOUNTED + 1))
        model.unknown = left / model.total if left else 1 / (model.total + 1)
        model.kept[0] = model.kept[0] * (1 if left else model.total / (model.total + 1))
    for n in range(2, order + 1):

        def sums_of(batches: Iterator[pa.RecordBatch], n: int = n, known: Model = model) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, n):
                level = block.levels[-1]
                answer = _read(known.counts, block.number, n, np.int64)[0]
                own = np.flatnonzero(answer & 1)
                count, history = answer[own] >> 1, level.history[own]
                kept = known.kept[n - 1][np.minimum(count, LARGEST_DISCOUNTED + 1)] * count
                shorter = known.of_tokens(block, n - 1)[level.token[own]]
                hashes = np.concatenate([[START_HASH], block.levels[-2].hashes])
                numbers = np.stack([np.bincount(history, x, len(hashes)) for x in (kept, count, shorter)])
                yield from _questions(n, block.number, hashes, numbers, parts)

        model.weights = [*model.weights, _ask(blocks, sums_of, _weigh, "backoff_weights")]
    return model


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's probability by a model of the texts for which ``learn`` holds.

    A text's tokens are its words, A-Z lower-cased and split at ASCII white
    space, and one end.  Returns for each row ``key``, ``n_tokens``, ``n_known``
    (tokens that occur in the texts learnt from), ``train_tokens`` (the number of
    tokens learnt from), ``base_score`` from the words' counts plus one half, and
    ``score`` by the model, both as sums of decimal logarithms.  A null text is
    empty, a null ``learn`` counts as false.  Without any text to learn from, all
    words are unknown and have probability 1 together.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    blocks = materialize(token_blocks(docs, key, text, learn), "token_blocks")
    model = fit(blocks, order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, order):
            counts = (_read(model.counts, block.number, 1, np.int64)[0] >> 1)[block.levels[0].of_token]
            base = np.log10((counts + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
            own = np.log10(model.of_tokens(block, order))
            sums = [np.add.reduceat(x, block.starts) for x in ((counts > 0).astype(np.int64), base, own)]
            total = np.full(len(block.sizes), model.total, np.int64)
            names = ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays([block.keys, *map(pa.array, (block.sizes, sums[0], total, *sums[1:]))], names=names)

    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    types = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInArrow(score, types).withColumnRenamed("key", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them, chosen by key."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = score_texts(read_documents(spark, data_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
