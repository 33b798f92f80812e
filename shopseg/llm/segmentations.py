"""Sampled SentencePiece segmentations without replacement, and decoding.

A text's possible segmentations form a lattice: every piece that matches at a
position leads to the position after it.  Adding Gumbel noise to all
segmentations' log-probabilities and taking the k largest samples k different
ones.  The search never lists them: a set of segmentations has one random
upper bound, drawn from its total probability, so always opening the set with
the largest bound (A-star search) yields the best k one after another.  Opening
a set draws its best segmentation and leaves two smaller sets with new bounds.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import pick, read_documents, text_blocks, texts_of

SAMPLES = 2
#: Text segmented at a time: a block takes some hundred times its size while its words are learnt.
SEGMENTED_BYTES = 1 << 20
#: Steps remembered by a task, about 32 bytes each; beyond it the memory starts afresh.
REMEMBERED_STEPS = 1_500_000
BLANK = "▁"
#: Log-probability of a byte of a character that no piece covers, below the rarest piece.
UNKNOWN_PENALTY = 10.0


def noise_bits(*parts: np.ndarray | int) -> np.ndarray:
    """Random 64-bit numbers that depend on the given whole numbers alone."""
    mixed = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for part in parts:
            mixed = (mixed ^ np.asarray(part).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            mixed = mixed ^ (mixed >> np.uint64(32))
    return mixed


def noise(*parts: np.ndarray | int) -> np.ndarray:
    """Uniform numbers between 0 and 1 that depend on the given whole numbers alone."""
    return ((noise_bits(*parts) >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52


class Pieces:
    """The vocabulary of a SentencePiece model as a letter tree with log-probabilities.

    A model with merge ranks for scores gets probabilities by Zipf's law: the
    n-th merge has a weight of 1/n.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        plain = [i for i in range(n) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        names = {i: self.model.id_to_piece(i) for i in plain}
        scores = np.array([self.model.get_score(i) for i in plain])
        usual = scores > -1e8
        if (scores[usual] == np.round(scores[usual])).all():
            scores = -np.log(np.where(usual, 2 - scores, 2 + n))
            scores -= np.log(np.exp(scores).sum())
        self.longest = max(map(len, names.values()))
        self.unknown = scores.min() - UNKNOWN_PENALTY
        self.byte_ids = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        inner = {name[:i] for name in names.values() for i in range(1, len(name))}
        nodes = {name: i + 1 for i, name in enumerate(sorted(inner | set(names.values()), key=lambda x: (x not in inner, x)))}
        within = sorted({c for name in names.values() if len(name) > 1 for c in name[1:]})
        #: By code point, the node of a first letter and the column of a later one; 0 where no piece has it.
        self.first, self.column = np.zeros((2, 0x110000), np.int32)
        for i, c in enumerate(within):
            self.column[ord(c)] = i + 1
        self.step = np.zeros((len(inner) + 1, len(within) + 1), np.int32)
        for name, node in nodes.items():
            if len(name) > 1:
                self.step[nodes[name[:-1]], self.column[ord(name[-1])]] = node
            else:
                self.first[ord(name)] = node
        self.node_id = np.full(len(nodes) + 1, -1, np.int32)
        self.node_score = np.full(len(nodes) + 1, -np.inf)
        for i, score in zip(plain, scores):
            self.node_id[nodes[names[i]]] = i
            self.node_score[nodes[names[i]]] = score
        self.joined = any(BLANK in name.lstrip(BLANK) for name in names.values())
        bytes_of = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids) if self.model.is_byte(int(i))}
        bytes_of |= {i: name.replace(BLANK, " ").encode() for i, name in names.items()}
        bytes_of |= {i: self.model.decode([i]).encode() for i in range(n) if self.model.is_unknown(i)}
        self.spelled = pa.array([bytes_of.get(i, b"") for i in range(n)], pa.large_binary())

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The UTF-8 text of each list of ids, without the blank that every segmented text gets in front."""
        if not ids:
            return []
        spelled = self.spelled.take(pa.array(np.concatenate(ids), pa.int32()))
        offsets, data = np.frombuffer(spelled.buffers()[1], np.int64), (spelled.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        cuts = offsets[np.cumsum([0, *map(len, ids)])].tolist() if len(spelled) else [0] * (len(ids) + 1)
        return [data[a + data.startswith(b" ", a, b) : b] for a, b in zip(cuts, cuts[1:])]

    def units(self, text: str) -> list[str]:
        """The text in parts that no piece joins: words, each with its blanks before it."""
        marked = BLANK + text.replace(" ", BLANK)
        if self.joined:
            return [marked]
        parts = marked.split(BLANK)
        if "" not in parts[1:]:
            return [BLANK + p for p in parts[1:]]
        out, blanks = [], ""
        for part in parts[1:]:
            blanks += BLANK
            if part:
                out.append(blanks + part)
                blanks = ""
        return out + [blanks] * bool(blanks)


class Lattice:
    """The segmentations of all units met so far, as steps from position to position.

    A step is a piece that matches at a position.  The steps of one position lie
    together, the longest piece first.  For each step, ``chance`` has the summed
    probabilities of its position's steps up to it, ``log_share`` the log of its
    own, ``log_left`` that of all others together, ``then`` the first step of the
    position after it (-1 at the unit's end) and ``ids`` the piece, or -1 minus the
    code point for a character that no piece covers.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        #: Units are numbered in the order in which they are first asked for.
        self.number: dict[str, int] = defaultdict(count().__next__)
        #: First step of each unit, and of each position in ascending order.
        self.starts, self.firsts = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.chance, self.log_share, self.log_left = (np.zeros(0) for _ in range(3))
        self.then, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def learn(self) -> None:
        """Add the steps of all units numbered since the last time."""
        units = list(islice(self.number, len(self.starts), None))
        if not units:
            return
        pieces, known_steps = self.pieces, len(self.then)
        lengths = np.array([len(u) for u in units], np.int64)
        points = np.frombuffer("\0".join([*units, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        begins = np.cumsum(lengths + 1) - lengths - 1
        left = np.repeat(begins + lengths, lengths + 1) - np.arange(len(points))
        # Positions by their distance from the unit's end, so that each is summed after those it leads to.
        order = np.argsort(left.astype(np.min_scalar_type(int(lengths.max()))), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        node = pieces.first[points]
        # Where pieces of each length match.
        bare = np.flatnonzero((pieces.node_id[node] < 0) & (left > 0))
        n_bytes = 1 + (points[bare] > 0x7F) + (points[bare] > 0x7FF) + (points[bare] > 0xFFFF)
        found = [(rank[bare], rank[bare + 1], pieces.unknown * n_bytes, -1 - points[bare].astype(np.int32))]
        at, depth = np.flatnonzero((node > 0) & (left > 0)), 1
        now = node[at]
        while len(at):
            ids = pieces.node_id[now]
            real = np.flatnonzero(ids >= 0)
            here = at[real]
            found.append((rank[here], rank[here + depth], pieces.node_score[now[real]], ids[real]))
            on = np.flatnonzero((now < len(pieces.step)) & (left[at] > depth))
            at = at[on]
            now = pieces.step[now[on], pieces.column[points[at + depth]]]
            on = np.flatnonzero(now)
            at, now, depth = at[on], now[on], depth + 1
        counts = np.zeros(len(order), np.int64)
        for here, *_ in found:
            counts[here] += 1
        stops = np.cumsum(counts)
        firsts, size = stops - counts, int(stops[-1])
        target, score, ids = np.empty(size, np.int32), np.empty(size), np.empty(size, np.int32)
        for here, *values in found:
            stops[here] -= 1
            place = stops[here]
            for column, value in zip((target, score, ids), values):
                column[place] = value
        levels = np.searchsorted(left[order], np.arange(1, int(lengths.max()) + 2))
        total, share = np.zeros(len(order)), np.empty(size)
        for a, b in zip(levels.tolist(), levels[1:].tolist()):
            start, stop = firsts[a], firsts[b - 1] + counts[b - 1]
            paths, own = score[start:stop] + total[target[start:stop]], firsts[a:b] - start
            top = np.maximum.reduceat(paths, own)
            weight = np.exp(paths - np.repeat(top, counts[a:b]))
            sums = np.add.reduceat(weight, own)
            total[a:b] = top + np.log(sums)
            share[start:stop] = weight / np.repeat(sums, counts[a:b])
        ends = levels[0]
        firsts, counts = firsts[ends:], counts[ends:]
        sums = np.cumsum(share)
        chance = sums - np.repeat(sums[firsts] - share[firsts], counts)
        chance[firsts + counts - 1] = 2
        # At most one step has over half; what it leaves is summed, not subtracted, so that small rests stay exact.
        rest = np.repeat(np.add.reduceat(np.where(share > 0.5, 0, share), firsts), counts)
        with np.errstate(divide="ignore"):
            log_share, log_left = np.log(share), np.log(np.where(share > 0.5, rest, 1 - share))
        then = np.where(target < ends, -1, known_steps + firsts[np.maximum(target - ends, 0)])
        for name, more in {
            "starts": known_steps + firsts[rank[begins] - ends], "firsts": known_steps + firsts, "chance": chance,
            "log_share": log_share, "log_left": log_left, "then": then, "ids": ids,
        }.items():
            own = getattr(self, name)
            setattr(self, name, np.concatenate([own, more.astype(own.dtype)]))

    def siblings(self, step: int) -> range:
        """All steps from the position of the given one."""
        n = int(np.searchsorted(self.firsts, np.int32(step), side="right"))
        return range(int(self.firsts[n - 1]), int(self.firsts[n]) if n < len(self.firsts) else len(self.then))

    def walk(self, step: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random steps from each position, given by its first step, to its unit's end: all steps in order, and how many each has."""
        owner, taken = np.arange(len(step)), []
        counts = np.zeros(len(step), np.int64)
        while len(step):
            luck = noise(len(taken), seed)
            step = step.copy()
            on = np.flatnonzero(self.chance[step] <= luck)
            while len(on):
                step[on] += 1
                on = on[self.chance[step[on]] <= luck[on]]
            taken.append((step, owner))
            counts[owner] += 1
            then = self.then[step]
            on = np.flatnonzero(then >= 0)
            step, owner, seed = then[on], owner[on], seed[on]
        begins = np.cumsum(counts) - counts
        steps = np.empty(int(counts.sum()), np.int32)
        for n, (step, owner) in enumerate(taken):
            steps[begins[owner] + n] = step
        return steps, counts


def log_sum(logs: np.ndarray) -> float:
    """Log of the summed exponentials."""
    top = float(logs.max(initial=-np.inf))
    return top + math.log(np.exp(logs - top).sum()) if top > -math.inf else top


def truncated_gumbel(log_mass: float, most: float, luck: float) -> float:
    """The largest noisy log-probability of a set with the given total, which ``most`` is known to exceed."""
    return -float(np.logaddexp(-most, math.log(-math.log(luck)) - log_mass))


def choose(logs: np.ndarray, luck: float) -> int:
    """One of the given places, each with a chance in proportion to its exponential."""
    sums = np.cumsum(np.exp(logs - logs.max()))
    return int(np.searchsorted(sums, luck * sums[-1], side="right"))


@dataclass
class Path:
    """A sampled segmentation, and the open set of those that leave it after its fixed beginning.

    ``leaving`` has, for each step, the log-probability of all open segmentations
    that leave the path there; ``gone`` has the other steps already taken.
    """

    steps: np.ndarray
    before: np.ndarray
    leaving: np.ndarray
    log_prob: float
    gone: dict[int, list[int]] = field(default_factory=dict)


class Search:
    """The best-first search over one text's segmentations."""

    def __init__(self, lattice: Lattice, units: np.ndarray, luck: list[list[float]]) -> None:
        self.lattice, self.units, self.luck = lattice, units, luck
        self.found: list[Path] = []
        self.open: list[tuple[float, int]] = []

    def next_starts(self) -> np.ndarray | None:
        """First steps of the positions from which to go on at random; None when no segmentation is left."""
        lattice = self.lattice
        luck = self.luck[len(self.found)]
        if not self.found:
            self.head, self.most = np.zeros(0, np.int32), -math.log(-math.log(luck[0]))
            return lattice.starts[self.units]
        if not self.open:
            return None
        bound, number = heapq.heappop(self.open)
        self.most = -bound
        path = self.found[number]
        n = choose(path.leaving, luck[0])
        gone = path.gone.setdefault(n, [int(path.steps[n])])
        others = [x for x in lattice.siblings(gone[0]) if x not in gone]
        shares = lattice.log_share[others]
        new = choose(shares, luck[1])
        gone.append(others[new])
        path.leaving[n] = path.before[n] + log_sum(np.delete(shares, new))
        self._open(number, luck[2])
        self.head = np.append(path.steps[:n], others[new]).astype(np.int32)
        ended = int(np.count_nonzero(lattice.then[path.steps[:n]] < 0))
        rest, then = lattice.starts[self.units[ended + 1 :]], lattice.then[others[new]]
        return np.append(then, rest) if then >= 0 else rest

    def _open(self, number: int, luck: float) -> None:
        mass = log_sum(self.found[number].leaving)
        if mass > -math.inf:
            heapq.heappush(self.open, (-truncated_gumbel(mass, self.most, luck), number))

    def add(self, steps: np.ndarray) -> None:
        """Take the path that `next_starts` and the random steps after it make, and open the set of those that leave it."""
        fixed = len(self.head)
        steps = np.concatenate([self.head, steps]) if fixed else steps
        logs = self.lattice.log_share[steps]
        after = np.cumsum(logs)
        before = after - logs
        leaving = before + self.lattice.log_left[steps]
        leaving[:fixed] = -np.inf
        self.found.append(Path(steps, before, leaving, float(after[-1])))
        self._open(len(self.found) - 1, self.luck[len(self.found) - 1][3])


def sample_block(lattice: Lattice, texts: list[str], keys: list[int], samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` different segmentations: ids, log-probability and inclusion probability."""
    if len(lattice.then) > REMEMBERED_STEPS:
        lattice.clear()
    split = [np.fromiter(map(lattice.number.__getitem__, lattice.pieces.units(t) if t else []), np.int32) for t in texts]
    lattice.learn()
    numbers = np.array(keys, np.uint64)
    luck = noise(numbers[:, None, None], np.arange(samples)[:, None], np.arange(4)).tolist()
    searches = [Search(lattice, units, own) for units, own in zip(split, luck)]
    going = [i for i, s in enumerate(searches) if len(s.units)]
    for turn in range(samples):
        starts = {i: begin for i in going if (begin := searches[i].next_starts()) is not None}
        going = list(starts)
        if not going:
            break
        sizes = np.array([len(b) for b in starts.values()])
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
        seeds = np.repeat(noise_bits(numbers[going], turn), sizes) + place.astype(np.uint64)
        steps, counts = lattice.walk(np.concatenate(list(starts.values())), seeds)
        cuts = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])].tolist()
        for i, a, b in zip(going, cuts, cuts[1:]):
            searches[i].add(steps[a:b])
    out = []
    for search in searches:
        if not len(search.units):
            out.append([(np.zeros(0, np.int32), 0.0, 1.0)])
            continue
        # The bound of what was left out decides how likely each sample was to be in.
        bar = -search.open[0][0] if search.open else -math.inf
        out.append([(_ids(lattice, p.steps), p.log_prob, -math.expm1(-math.exp(min(p.log_prob - bar, 700.0)))) for p in search.found])
    return out


def _ids(lattice: Lattice, steps: np.ndarray) -> np.ndarray:
    """The steps' piece ids; a character without a piece becomes its bytes."""
    ids = lattice.ids[steps]
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids
    points, byte_ids = -1 - ids[bare], lattice.pieces.byte_ids
    if points.max() < 0x80:
        ids[bare] = byte_ids[points]
        return ids
    parts = np.split(ids, bare)
    return np.concatenate([parts[0], *[np.concatenate([byte_ids[list(chr(c).encode("utf-8", "replace"))], p[1:]]) for c, p in zip(points.tolist(), parts[1:])]]).astype(np.int32)


@lru_cache(maxsize=2)
def lattice_of(path: str) -> Lattice:
    """One lattice for each model file and Python worker."""
    return Lattice(Pieces(path))


def sample_segmentations(
    docs: DataFrame, model: str, samples: int = SAMPLES, seed: int = 42, key: str = "doc_id", text: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """Different random segmentations of every row's whole text.

    Returns ``key``, ``sample`` (0, 1, ... from the largest noisy log-probability
    down), ``ids``, ``log_prob`` and ``inclusion``, the probability of being among
    the samples.  Every sample is decoded again: ``decoded_sha256`` is the digest of
    that text, and ``round_trip`` tells whether it equals the row's.  The columns
    named in ``carried`` follow.  The noise depends on ``seed`` and the row's key, so equal rows get
    equal samples.  A text with fewer segmentations than ``samples`` gives them all.
    A null or empty text has one segmentation, without pieces.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        for block in text_blocks(batches, size=SEGMENTED_BYTES):
            texts = texts_of(block)
            found = sample_block(lattice, texts, block.column("noise").to_pylist(), samples)
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            flat = [x for f in found for x in f]
            cuts = np.cumsum([0, *[len(ids) for ids, _, _ in flat]])
            decoded = lattice.pieces.decode([ids for ids, _, _ in flat])
            yield pa.RecordBatch.from_arrays([
                block.column("key").take(pa.array(owner)),
                pa.array([i for f in found for i in range(len(f))], pa.int32()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.concatenate([ids for ids, _, _ in flat]), pa.int32())),
                pa.array([p for _, p, _ in flat], pa.float64()), pa.array([q for _, _, q in flat], pa.float64()),
                pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string()), pa.array([d == texts[i].encode() for i, d in zip(owner, decoded)], pa.bool_()),
                *[block.column(c).take(pa.array(owner)) for c in others],
            ], names=["key", "sample", "ids", "log_prob", "inclusion", "decoded_sha256", "round_trip", *others])
        # The Python worker lives on between tasks, of other jobs too.
        lattice.clear()

    others = {f"carried_{i}": name for i, name in enumerate(carried)}
    rows = pick(docs, key=key, text=text, **others)
    kind = rows.schema["key"].dataType.simpleString()
    types = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in others)
    rows = rows.withColumn("noise", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col("key").cast("string"), F.lit("null"))), 1))
    out = rows.mapInArrow(
        segment, f"key {kind}, sample int, ids array<int>, log_prob double, inclusion double, decoded_sha256 string, round_trip boolean{types}"
    )
    return out.withColumnsRenamed({"key": key} | others)


def decode(segmented: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``segmented`` with the text of its ids as ``decoded``; null ids give null."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice_of(model).pieces.model
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [None if x is None else own.decode(x) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=[*part.schema.names, "decoded"])

    segmented = segmented.drop("decoded")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in segmented.schema)
    return segmented.mapInArrow(texts, f"{types}, decoded string")


def document_segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different random segmentations of every document, each decoded and compared with its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read_documents(spark, data_dir), model)
