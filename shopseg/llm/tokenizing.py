"""Whole-text encoding with the tokenizers library, one encoding per distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Words remembered by a Python worker, some 200 bytes each; beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_500_000
LONGEST_REMEMBERED = 64
WORDS_PER_CALL = 200
GROUPS_PER_CALL = 50

_TWO_SPACES = re.compile(r"\s\s|\0")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")


class TextEncoder:
    """Ids of whole texts, as the tokenizer gives them.

    A byte-level tokenizer with the usual split pattern never joins a
    character with a blank that follows it, so a text's ids are those of its
    words, each with its leading blank.  Distinct words are encoded once and
    remembered.  Any other tokenizer encodes each text as it stands, and so
    does this one with texts that hold one of its special tokens.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        own = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(own, pre_tokenizers.ByteLevel) and own.use_regex and not own.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes of text behind each id: a byte-level piece has one letter for each byte.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for piece, i in vocabulary.items():
            self.n_bytes[i] = len(piece)
        marks = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        for i, mark in marks.items():
            self.n_bytes[i] = len(mark.encode())
        self.special = re.compile("|".join(map(re.escape, marks.values())) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        def store(word: str, ids: np.ndarray) -> None:
            self.known[word] = ids.astype(np.uint32).tobytes()

        joinable = [w for w in words if w[:1] == " " and not w[-1].isspace()]
        groups = [joinable[i : i + WORDS_PER_CALL] for i in range(0, len(joinable), WORDS_PER_CALL)]
        for some in (groups[i : i + GROUPS_PER_CALL] for i in range(0, len(groups), GROUPS_PER_CALL)):
            encoded = self.tokenizer.encode_batch_fast(["".join(group) for group in some], add_special_tokens=False)
            for group, ids in zip(some, (np.array(e.ids, np.uint32) for e in encoded)):
                ends = np.cumsum([len(w.encode()) for w in group])
                cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right")
                packed, last = ids.tobytes(), 0
                for word, cut in zip(group, (4 * cuts).tolist()):
                    self.known[word] = packed[last:cut]
                    last = cut
        for word in words.difference(joinable):
            store(word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        if not self.by_word:
            encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            return [np.array(e.ids, np.uint32) for e in encoded]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts) if self.special.search(t)}
        if whole:
            texts = ["" if i in whole else t for i, t in enumerate(texts)]
        split = [_WORD_START.split(t) if _TWO_SPACES.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts]
        new = set().union(*split).difference(self.known)
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        for i, own in whole.items():
            ids[i] = np.array(own, np.uint32)
        return ids

    def spans(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids and each id's first and end character (end exclusive).

        An id that holds part of a character's bytes covers that character.
        """
        if not self.by_word:
            encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
            found = [np.array(e.offsets, np.int64).reshape(-1, 2) for e in encoded]
            return [(np.array(e.ids, np.uint32), o[:, 0], o[:, 1]) for e, o in zip(encoded, found)]
        out = []
        for text, ids in zip(texts, self.encode(texts)):
            ends = np.cumsum(self.n_bytes[ids])
            starts = ends - self.n_bytes[ids]
            if len(ids) and ends[-1] != len(text):
                letter = np.frombuffer(text.encode(), np.uint8)
                number = np.cumsum((letter & 0xC0) != 0x80)
                starts, ends = number[starts] - 1, number[ends - 1]
            out.append((ids, starts, ends))
        return out


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return TextEncoder(path)
