"""Runs of words that repeat with a fixed period, and texts without the repeats.

Short periods are found by comparing all words with those a fixed lag behind.
Longer ones are found scale by scale.  At scale s, each window of 2**s places
names the place where the following 2**(s+1) words have the smallest hash.
Inside a run of period q from 2**s to under 2**(s+1), windows q apart name
places q apart, and equal stretches of that many words lie q apart at least.
So two neighbours among the equal named places give the period, and comparing
words to both sides gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.llm.common import pick, text_blocks

#: Periods below 2**FIRST_SCALE are found by lags.
FIRST_SCALE = 3
#: The windows of a scale fit into a run if it has its period this many times.
FEWEST_REPEATS = 4

_STEP_A, _STEP_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of stretches twice as long, from those of stretches of ``width`` words."""
    first = hashes[:-width] * _STEP_A
    return ((first ^ (first >> np.uint64(32))) + hashes[width:]) * _STEP_B


def _named_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places with the smallest hash of any window, the first of equal ones."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    places = (least & low).astype(np.int64)
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


def _equal_stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which every word equals the one ``lag`` behind."""
    end, step = at, 64
    while end + lag < len(words):
        ahead = words[end + lag : end + lag + step]
        differ = np.flatnonzero(words[end : end + len(ahead)] != ahead)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(ahead), 2 * step
    start, step = at, 64
    while start > 0:
        first = max(0, start - step)
        differ = np.flatnonzero(words[first:start] != words[first + lag : start + lag])
        if len(differ):
            start = first + int(differ[-1]) + 1
            break
        start, step = first, 2 * step
    return start, end


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of ``period`` is a period too; a run that long has no other smaller one."""
    parts = (period // n for n in range(2, period + 1) if period % n == 0)
    return not any(np.array_equal(words[start : start + period], words[start + p : start + p + period]) for p in parts)


def word_runs(words: np.ndarray, lengths: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in texts laid end to end.

    ``words`` has a number for each word and, after each text, one that occurs
    nowhere else.  ``lengths`` are the texts' words, the longest text first.
    """
    ends = np.cumsum(lengths + 1)
    found = []

    def part(period: int) -> np.ndarray:
        """The texts that are long enough for a run of this period."""
        n = int(np.searchsorted(-lengths, -max(min_words, min_repeats * period), side="right"))
        return words[: ends[n - 1] if n else 0]

    def keep(start: int, end: int, period: int) -> None:
        length = end - start + period
        if length >= max(min_words, min_repeats * period) and _is_smallest(words, start, period):
            found.append((start, length, period))

    for lag in range(1, 1 << FIRST_SCALE):
        own = part(lag)
        if not len(own):
            return found
        same = np.concatenate([[False], own[:-lag] == own[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] + lag >= max(min_words, min_repeats * lag)
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
            keep(start, end, lag)
    hashes, width = (words.astype(np.uint64) + np.uint64(1)) * _STEP_B, 1
    scale = FIRST_SCALE
    while len(own := part(1 << scale)):
        hashes = hashes[: len(own)]
        while width < 2 << scale:
            hashes, width = _joined(hashes, width), 2 * width
        places = _named_places(hashes, 1 << scale)
        order = np.lexsort((places, hashes[places]))
        at, named = places[order], hashes[places[order]]
        lags = np.diff(at)
        near = np.flatnonzero((named[1:] == named[:-1]) & (lags >= 1 << scale) & (lags < 2 << scale))
        last, end = 0, 0
        for lag, place in sorted(zip(lags[near].tolist(), at[near].tolist())):
            if lag != last or place >= end:
                start, end = _equal_stretch(own, place, lag)
                last = lag
                keep(start, end, lag)
        scale += 1
    return found


def _block_runs(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """The runs of each text and its words without the repeats, joined by blanks."""
    split = [text.split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    order = np.argsort(-lengths, kind="stable")
    numbers: dict[bytes, int] = {}
    flat = np.empty(int(lengths.sum()) + len(texts), np.int64)
    starts = np.cumsum(lengths[order] + 1) - lengths[order] - 1
    for i, at in zip(order.tolist(), starts.tolist()):
        flat[at : at + len(split[i])] = [numbers.setdefault(word, len(numbers)) for word in split[i]]
        flat[at + len(split[i])] = -1 - i
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted(word_runs(flat, lengths[order], min_words, min_repeats), key=lambda run: (run[0], run[2])):
        place = int(np.searchsorted(starts, start, side="right")) - 1
        runs[order[place]].append((start - int(starts[place]), length, period))
    for words, own in zip(split, runs):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words[:] = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, [b" ".join(words) for words in split]


def periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = FEWEST_REPEATS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and ``collapsed`` of every row.

    A run is a stretch of at least ``min_words`` words that holds its smallest
    period ``min_repeats`` times or more and can't be made longer.
    ``collapsed`` is the text's words without those that any run holds after
    its first period.  Words are what ASCII white space separates; a null text has none.
    """
    if min_repeats < FEWEST_REPEATS:
        raise ValueError(f"min_repeats must be at least {FEWEST_REPEATS}")
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            runs, collapsed = _block_runs(pc.fill_null(block.column("text"), "").cast(pa.binary()).to_pylist(), min_words, min_repeats)
            cuts = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
            items = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(item))
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.ListArray.from_arrays(cuts, items), pa.array(collapsed, pa.string())], names=["key", "runs", "collapsed"]
            )

    rows = pick(docs, key=key, text=text)
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(find, f"key {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run with the greatest length by period; of equals the first in the list, null without any."""
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and checksums of all runs and of the text without repeats."""
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
