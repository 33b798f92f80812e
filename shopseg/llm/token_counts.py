"""Token counts of the sections of documents, from one encoding of each whole text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import pick, read_documents, text_blocks, texts_of
from shopseg.llm.tokenizing import text_encoder

RULES = ("start", "end", "share")


def line_bounds(text: str) -> np.ndarray:
    """First character of each line, then the text's length; a line keeps its line break."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.concatenate([[0], ends])


def tokens_before(at: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens belong to the characters before each position, by the rule for crossing tokens."""
    if rule == "start":
        return np.searchsorted(starts, at, side="left").astype(np.float64)
    whole = np.searchsorted(ends, at, side="right")
    if rule == "end" or not len(starts):
        return whole.astype(np.float64)
    cut = np.minimum(whole, len(starts) - 1)
    part = np.clip((at - starts[cut]) / np.maximum(ends[cut] - starts[cut], 1), 0, 1)
    return whole + np.where(whole < len(starts), part, 0)


def section_token_counts(
    docs: DataFrame, tokenizer: str, rule: str = "start", sections: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` names a column of type ``array<struct<start:bigint,end:bigint>>``
    in characters, end exclusive; sections may overlap or leave gaps.  Without
    it the sections are the text's lines.  Each text is encoded once, as a
    whole, and its tokens' character spans are matched with the sections.  A
    token that crosses a boundary counts, by ``rule``:

    * ``start``: in the section with its first character;
    * ``end``: in the section with its last character;
    * ``share``: in each section by the share of its characters there.

    Returns one row per input row: ``key``, ``n_tokens`` and ``sections`` with
    ``start``, ``end`` and ``n_tokens`` each.  With disjoint sections that cover
    the text, the counts add up to the document's.  A null text is empty: no
    tokens and one empty line.  Null or backward sections hold no tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.float64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for block in text_blocks(batches):
            texts = texts_of(block)
            given = block.column("sections").to_pylist() if sections else [None] * len(texts)
            totals, begins, stops, counts = [], [], [], []
            for value, own, (ids, starts, ends) in zip(texts, given, encoder.spans(texts)):
                if sections:
                    pairs = [((s or {}).get("start") or 0, (s or {}).get("end") or 0) for s in own or ()]
                    bounds = np.array(pairs, np.int64).reshape(-1, 2)
                    begin, stop = bounds[:, 0], np.maximum(bounds[:, 0], bounds[:, 1])
                    found = tokens_before(stop, starts, ends, rule) - tokens_before(begin, starts, ends, rule)
                else:
                    bounds = line_bounds(value)
                    begin, stop = bounds[:-1], bounds[1:]
                    found = np.diff(tokens_before(bounds, starts, ends, rule))
                totals.append(len(ids))
                begins.append(begin)
                stops.append(stop)
                counts.append(found)
            cuts = np.concatenate([[0], np.cumsum([len(c) for c in counts])])
            items = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (begins, stops, counts)], fields=list(item))
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), items)],
                names=["key", "n_tokens", "sections"],
            )

    rows = pick(docs, key=key, text=text, **({"sections": sections} if sections else {}))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(count, f"key {kind}, n_tokens long, sections array<struct<start:bigint,end:bigint,n_tokens:double>>")
    return out.select(F.col("key").alias(key), "n_tokens", "sections")


def document_line_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document and of each of its lines."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return section_token_counts(read_documents(spark, data_dir), tokenizer)
