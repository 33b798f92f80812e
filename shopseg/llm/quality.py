"""Quality rules: outliers among documents of one language and source.

Each text becomes a vector of transformed counts.  For every language and
source, a minimum-covariance-determinant estimate describes the majority: the
three quarters of the documents that lie closest together.  It is found by
repeated concentration steps, each a Spark aggregation over all documents, and
texts too far from it are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import pick, read_documents, text_blocks, texts_of
from shopseg.llm.text_stats import NAMES, text_stats
from shopseg.sources.storage import materialize

FEATURES = ("word_length", "symbols", "capitals", "dup_lines", "repeats")
#: Least spread of each feature: smaller differences never make an outlier.
LEAST_SPREAD = (0.08, 0.2, 0.3, 0.15, 0.15)
#: Share of each group's documents that its estimate rests on.
MAJORITY = 0.75
#: Chance that a document of a normally distributed group is rejected.
FALSE_ALARM = 1e-6
#: Documents from which on a group's own estimate counts in full.
FULL_GROUP = 200
#: Words of an average text added to each text, so that short texts don't stand out by chance.
PRIOR_WORDS = 20
#: Estimates stand once no group's log-determinant falls by more.
TOLERANCE = 0.01


def chi_square_bound(chance: float, n: int = len(FEATURES)) -> float:
    """Value that a chi-square number with ``n`` degrees of freedom exceeds with this chance (Wilson and Hilferty)."""
    part = 2 / (9 * n)
    return n * (1 - part + NormalDist().inv_cdf(1 - chance) * part**0.5) ** 3


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``key``, ``text_hash``, ``lang``, ``source`` and the counts of every row; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            stats = np.array([text_stats(t) for t in texts_of(block)], np.int64)
            kept = ["key", "text_hash", "lang", "source"]
            yield pa.RecordBatch.from_arrays([*[block.column(c) for c in kept], *map(pa.array, stats.T)], names=[*kept, *NAMES])

    rows = pick(docs, key=key, text=text, lang=lang, source=source).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("lang", "source")})
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, text_hash long, lang string, source string, " + ", ".join(f"{c} long" for c in NAMES))


def features() -> dict[str, Column]:
    """The vector of a text, from its counts."""
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "word_length": F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / words),
        "symbols": F.log1p(10 * F.col("n_symbols") / words),
        "capitals": F.log1p(10 * F.col("n_capitals") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def group_parts(stats: DataFrame) -> DataFrame:
    """Which estimates judge the documents of each ``lang`` and ``source``: ``parts`` of a ``group`` and its ``weight``.

    The weight of a language and source's own estimate grows with its documents,
    up to `FULL_GROUP`.  The rest goes to the estimate of the whole language in the
    same way, and what is left then to that of the whole table.
    """
    def name(*cols: str) -> Column:
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = sizes.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("n").alias("n_lang"))
    own, language = (F.least(F.lit(1.0), F.col(n) / FULL_GROUP) for n in ("n", "n_lang"))
    shares = [(name("lang", "source"), own), (name("lang"), (1 - own) * language), (F.lit(""), (1 - own) * (1 - language))]
    parts = F.array(*[F.struct(group.alias("group"), weight.alias("weight")) for group, weight in shares])
    return sizes.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "lang", "source", name("lang").alias("language"), F.filter(parts, lambda p: p["weight"] > 0).alias("parts")
    )


def _of_kind(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """Joins ``rows`` with what ``kinds`` has for their language and source; nulls match."""
    kinds = kinds.withColumnsRenamed({"lang": "l", "source": "s"})
    return rows.join(kinds, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).drop("l", "s")


def _memberships(parts: DataFrame) -> DataFrame:
    """``groups`` of each language and source: all estimates in use that its documents are part of."""
    used = parts.select(F.explode("parts.group").alias("group")).distinct()
    of = parts.select("lang", "source", F.explode(F.array(F.get("parts.group", F.lit(0)), "language", F.lit(""))).alias("group"))
    return of.join(used, "group", "left_semi").groupBy("lang", "source").agg(F.collect_set("group").alias("groups"))


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean, inverse covariance (upper half) and log-determinant of each group of ``rows``."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    moments = rows.groupBy("group").agg(
        F.array(*[F.avg(f) for f in FEATURES]).alias("mean"),
        F.array(*[F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in pairs]).alias("covariance"),
    )

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        up = tuple(np.array(pairs).T)
        for frame in frames:
            if len(frame):
                full = np.zeros((len(frame), len(FEATURES), len(FEATURES)))
                full[:, up[0], up[1]] = full[:, up[1], up[0]] = np.stack(frame["covariance"])
                full += np.diag(np.square(LEAST_SPREAD))
                frame["inverse"] = list(np.linalg.inv(full)[:, up[0], up[1]])
                frame["log_det"] = np.linalg.slogdet(full)[1]
                yield frame[["group", "mean", "inverse", "log_det"]]

    return moments.mapInPandas(invert, "group string, mean array<double>, inverse array<double>, log_det double")


def _distance(mean: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of a row's features from an estimate."""
    away = [F.col(f) - F.get(mean, F.lit(i)) for i, f in enumerate(FEATURES)]
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    terms = [(1 if i == j else 2) * away[i] * away[j] * F.get(inverse, F.lit(k)) for k, (i, j) in enumerate(pairs)]
    return sum(terms[1:], terms[0])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance from the row's group."""
    return rows.join(estimates, "group").withColumn("distance", _distance(F.col("mean"), F.col("inverse"))).drop("mean", "inverse", "log_det")


def majority_estimates(rows: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group.

    From the features' medians and quartiles, each step keeps the share
    `MAJORITY` of a group closest to its estimate and estimates anew.  The
    determinant falls with every step; the steps end once it no longer does.
    """
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES])
    spread = [F.greatest((F.get(f, F.lit(2)) - F.get(f, F.lit(0))) / 1.349, F.lit(least)) for f, least in zip(FEATURES, LEAST_SPREAD)]
    n = len(FEATURES)
    now = materialize(quartiles.select(
        "group", F.array(*[F.get(f, F.lit(1)) for f in FEATURES]).alias("mean"),
        F.array(*[1 / spread[i] ** 2 if i == j else F.lit(0.0) for i in range(n) for j in range(i, n)]).alias("inverse"),
        F.lit(float("inf")).alias("log_det"),
    ), "estimates")
    while True:
        placed = _with_distance(rows, now)
        # Written, so that its size is known and a group with most of the rows isn't shuffled.
        bound = materialize(placed.groupBy("group").agg(F.percentile_approx("distance", MAJORITY, 1000).alias("bound")), "bounds")
        new = materialize(_estimates(placed.join(bound, "group").where("distance <= bound")), "estimates")
        before = now.select("group", F.col("log_det").alias("before"))
        fall = new.join(before, "group").agg(F.max(F.col("before") - F.col("log_det"))).first()[0]
        now = new
        if fall is None or fall <= TOLERANCE:
            return now


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts and verdict of every row.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated windows of five.  ``kept``: neither that nor an outlier, by
    ``distance``.  A document is judged by its language and source, and the fewer
    documents these have, the more by all of its language; see `group_parts`.
    Null languages and sources are groups like others.
    """
    stats = materialize(count_words(docs, key, text, lang, source), "word_counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stats.withColumns(features()).withColumn("base_failed", failed)
    # These tables have one row for each language and source.
    parts = materialize(group_parts(stats), "groups")
    members = _of_kind(rows, materialize(_memberships(parts), "groups")).select(F.explode("groups").alias("group"), *FEATURES)
    estimates = majority_estimates(members)
    # The majority is narrower than the whole; the middle distance tells by how much.
    middle = _with_distance(members, estimates).groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / chi_square_bound(0.5), F.lit(1.0)).alias("wider"))
    judges = parts.select("lang", "source", F.inline("parts")).join(estimates, "group").join(middle, "group")
    judge = F.struct((F.col("weight") / F.col("wider")).alias("weight"), "mean", "inverse")
    judges = materialize(judges.groupBy("lang", "source").agg(F.collect_list(judge).alias("judges")), "judges")
    distance = F.aggregate("judges", F.lit(0.0), lambda total, j: total + j["weight"] * _distance(j["mean"], j["inverse"]))
    return _of_kind(rows, judges).withColumn("distance", distance).select(
        F.col("key").alias(key), "text_hash", *NAMES, "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= chi_square_bound(FALSE_ALARM))).alias("kept"), "distance",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the documents' words and lines, and which documents to keep."""
    found = judge_quality(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
