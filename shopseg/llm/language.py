"""Language identification by cross-parsing.

Each language is known by a sample of its text.  A new text is cut into phrases,
each the longest that occurs somewhere in the sample; the language that needs
the fewest phrases wins.  A suffix automaton finds those phrases in one step
for each character.  The automata are small tables, so that a task walks many
texts and all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import pick, read_documents, text_blocks, texts_of

#: Characters of labelled text that make a language's automaton, and the most taken from one document.
SAMPLE_CHARS = 40_000
CHARS_PER_DOCUMENT = 400
#: A text is parsed in pieces of this many characters, each of which starts a phrase.
PIECE = 512
#: Letters with a column of their own in the automata; steps by rarer ones are looked up in a list.
LETTERS = 62
UNKNOWN = "und"


def prepared(text: str) -> str:
    """Small letters with one blank between words; digits and signs count as blanks."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text`` from state 0."""
    step: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and letter not in step[state]:
            step[state][letter] = new
            state = link[state]
        if state != -1:
            target = step[state][letter]
            if length[state] + 1 == length[target]:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state != -1 and step[state].get(letter) == target:
                    step[state][letter] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return step


@dataclass
class Languages:
    """Automata of all languages in one table.

    Row ``s``, column ``c``: twice the state after letter ``c`` in state ``s``, plus
    one if a new phrase starts with that letter.  The last column stands for a
    letter no sample has.  The samples' rarer letters are numbered on from there:
    ``rare_keys`` has their steps' states and letters in ascending order,
    ``rare_steps`` where they lead, and ``restarts`` the step of each language and
    rare letter that starts a new phrase.
    """

    names: list[str]
    letters: str
    table: np.ndarray
    roots: np.ndarray
    rare_keys: np.ndarray
    rare_steps: np.ndarray
    restarts: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> Languages:
        names = sorted(samples)
        counts: dict[str, int] = {}
        for text in samples.values():
            for letter in set(text):
                counts[letter] = counts.get(letter, 0) + text.count(letter)
        letters = "".join(sorted(counts, key=lambda c: (-counts[c], c)))
        common = min(LETTERS, len(letters))
        number = {c: i + (i >= common) for i, c in enumerate(letters)}
        tables, roots, size = [], [], 0
        rare, restarts = {np.iinfo(np.int64).max: 0}, []
        for name in names:
            automaton = suffix_automaton(samples[name])
            table = np.full((len(automaton), common + 1), -1, np.int64)
            restarts.append(np.full(len(letters) - common, 2 * size + 1, np.int32))
            for state, step in enumerate(automaton):
                for letter, target in step.items():
                    if (column := number[letter]) < common:
                        table[state, column] = 2 * (target + size)
                        continue
                    rare[(state + size) * (len(letters) + 1) + column] = 2 * (target + size)
                    if state == 0:
                        restarts[-1][column - common - 1] = 2 * (target + size) + 1
            # Without a transition a phrase ends here and the letter starts the next one.
            restart = np.where(table[0] >= 0, table[0], 2 * size) + 1
            tables.append(np.where(table >= 0, table, restart).astype(np.int32))
            roots.append(size)
            size += len(automaton)
        keys = np.array(sorted(rare), np.int64)
        steps = np.array([rare[k] for k in keys.tolist()], np.int32)
        return cls(names, letters, np.concatenate(tables), np.array(roots), keys, steps, np.stack(restarts))

    def _rare(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Steps of all languages from their states by rare letters."""
        wanted = state.astype(np.int64) * (len(self.letters) + 1) + letter
        place = np.searchsorted(self.rare_keys, wanted)
        return np.where(self.rare_keys[place] == wanted, self.rare_steps[place], self.restarts[:, letter - self.table.shape[1]])

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each prepared text takes in each language."""
        width = self.table.shape[1]
        codes = np.full(0x110000, width - 1, np.int32)
        codes[[ord(c) for c in self.letters]] = [i + (i >= width - 1) for i in range(len(self.letters))]
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        letter = codes[points]
        column = np.minimum(letter, width - 1).astype(np.uint8)
        any_rare = bool((letter >= width).any())
        lengths = np.array([len(t) for t in texts], np.int64)
        n_pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), n_pieces)
        first = np.repeat(np.cumsum(lengths) - lengths, n_pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        starts = first + number * PIECE
        sizes = np.minimum(PIECE, np.repeat(lengths, n_pieces) - number * PIECE)
        longest = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[longest], sizes[longest], owner[longest]
        flat = self.table.ravel()
        state = np.tile(self.roots[:, None], len(starts))
        found = np.ones(state.shape, np.int32)
        going = np.searchsorted(-sizes, -np.arange(PIECE), side="left")
        for i in range(int(sizes[0]) if len(sizes) else 0):
            n = going[i]
            step = flat[state[:, :n] * width + column[starts[:n] + i]]
            if any_rare and len(rare := np.flatnonzero(letter[starts[:n] + i] >= width)):
                step[:, rare] = self._rare(state[:, rare], letter[starts[rare] + i])
            found[:, :n] += step & 1
            state[:, :n] = step >> 1
        return np.stack([np.bincount(owner, weights=f, minlength=len(texts)) for f in found], axis=1)


def learn_languages(labelled: DataFrame) -> Languages:
    """Automata from columns ``key``, ``text`` and ``lang``.

    For each language, the starts of documents in the order of their keys' hashes,
    until `SAMPLE_CHARS` are reached or the language has no more.  That bounds what
    comes to the driver, as every document taken has a letter at least.  Languages
    of short documents take further passes, each over four times as many.
    """
    usable = labelled.where("lang is not null").select(
        "lang", F.xxhash64(F.col("key").cast("string")).alias("turn"), F.substring("text", 1, 2 * CHARS_PER_DOCUMENT).alias("text")
    ).where(F.col("text").rlike(r"\p{L}"))
    samples: dict[str, str] = {}
    most, going = 2 * -(-SAMPLE_CHARS // CHARS_PER_DOCUMENT), True
    while going:
        first = usable.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "text"))).where(F.col("n") <= most)
        going = []
        for lang, rows in groupby(first.orderBy("lang", "n").collect(), key=lambda r: r.lang):
            known, n = "", 0
            for n, row in enumerate(rows, 1):
                if len(known) < SAMPLE_CHARS and (new := prepared(row.text)[:CHARS_PER_DOCUMENT]):
                    known += f" {new}"
            if known:
                samples[lang] = known
            if len(known) < SAMPLE_CHARS and n == most:
                going.append(lang)
        usable, most = usable.where(F.col("lang").isin(going)), 4 * most
    none = np.zeros(0, np.int64)
    return Languages.learn(samples) if samples else Languages([], "", np.zeros((1, 1), np.int32), none, none, none, none)


def identify_languages(docs: DataFrame, languages: Languages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row.

    The score is how many phrases the winner saves against the runner-up, as a
    share: 0 for a tie, which goes to the first name, and 1 with one language
    only.  A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches):
            texts = [prepared(t) for t in texts_of(block)]
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            some = np.array([bool(t) for t in texts]) & bool(known.names)
            if some.any():
                phrases = known.phrases(texts)[some]
                names[some] = np.array(known.names, object)[phrases.argmin(axis=1)]
                two = np.sort(phrases, axis=1)[:, :2]
                scores[some] = 1 - two[:, 0] / two[:, 1] if two.shape[1] > 1 else 1
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(names, pa.string()), pa.array(scores)], names=["key", "lang_pred", "score"])

    rows = pick(docs, key=key, text=text)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = pick(read_documents(spark, data_dir), key="doc_id", text="text", lang="lang")
    held_out = F.coalesce(F.crc32(F.col("key").cast("string")) % 3 == 1, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    found = identify_languages(docs, languages, key="key")
    return found.select(F.col("key").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
