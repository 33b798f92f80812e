"""Counts over the words and lines of one text."""

from __future__ import annotations

import numpy as np

WINDOW = 5
BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five that occurs at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum((hashes[i : i + n] * step for i, step in enumerate(_STEPS)), np.zeros(n, np.uint64))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    at = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    change = np.zeros(len(words) + 1, np.int64)
    change[at] += 1
    change[at + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_stats(text: str) -> tuple[int, ...]:
    """The counts in `NAMES`; words are what ASCII white space separates, characters are code points."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    blanks = len(data) - len(data.translate(None, BLANKS))
    return (
        len(words), len(text) - blanks, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), len(data) - len(data.translate(None, CAPITALS)), len(set(words)),
    )
