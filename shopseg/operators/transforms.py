"""Feature transforms that learn state: standardisation, one-hot encoding and PCA.

Each transform separates fitting from applying.  Fitting reduces the data to
model-sized values (means, deviations, a vocabulary, a d x d covariance) in
one distributed pass; applying is a plain projection of JVM expressions, so
scoring stays in whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ONE_HOT_LEVELS = 1000


# ---------------------------------------------------------------------------
# Standardisation with the population deviation.
# ---------------------------------------------------------------------------


def standard_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), group_cols: Sequence[str] = ()) -> DataFrame:
    """``(x - mean) / population deviation`` for each column; 0 where the deviation is 0.

    Nulls stay null and are skipped by the statistics.  The statistics are a
    scalar subquery (or, with ``group_cols``, one row per group joined back),
    so nothing is collected.  Output columns keep their names.
    """
    stats_aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        stats_aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    stats = df.groupBy(*group_cols).agg(*stats_aggs)
    if group_cols:
        # One row per window; the number of windows is fixed by the calendar.
        joined = df.join(F.broadcast(stats), list(group_cols), "left")
        moments = {name: F.col(name) for name in stats.columns}
    else:
        packed = stats.select(F.struct(*stats.columns).alias("s")).scalar()
        joined = df.withColumn("_moments", packed)
        moments = {name: F.col("_moments").getField(name) for name in stats.columns}
    scaled = [
        F.when(moments[f"_s{i}"] == 0, F.when(F.col(c).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(c).cast("double") - moments[f"_m{i}"]) / moments[f"_s{i}"])
        .alias(c)
        for i, c in enumerate(cols)
    ]
    return joined.select(*group_cols, *keep, *scaled)


# ---------------------------------------------------------------------------
# One-hot encoding over the observed levels, null being a level of its own.
# ---------------------------------------------------------------------------


def level_name(value: str | None, prefix: str = "x0_") -> str:
    return prefix + ("nan" if value is None else str(value))


def fit_levels(df: DataFrame, col: str, max_levels: int = MAX_ONE_HOT_LEVELS) -> list[str | None]:
    """Sorted distinct values of ``col`` (None last); the vocabulary is bounded by ``max_levels``.

    Only the vocabulary reaches the driver; a column with more levels than
    the bound is rejected rather than silently truncated.
    """
    rows = df.select(col).distinct().limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels; one-hot encoding is not sensible")
    values = [r[0] for r in rows]
    return sorted(v for v in values if v is not None) + ([None] if None in values else [])


def indicator(col: str, level: str | None) -> Column:
    hit = F.col(col).isNull() if level is None else F.col(col).eqNullSafe(F.lit(level))
    return hit.cast("double")


def one_hot_wide(df: DataFrame, col: str, levels: Sequence[str | None], prefix: str = "x0_") -> DataFrame:
    """Append one 0/1 column per level, named ``<prefix><value>`` (``<prefix>nan`` for null)."""
    return df.withColumns({level_name(v, prefix): indicator(col, v) for v in levels})


def one_hot_long(df: DataFrame, key: str, col: str, levels: Sequence[str | None], prefix: str = "x0_") -> DataFrame:
    """One row per key and level with value 1.0 on the row's own level, else 0.0."""
    cells = F.array(*[F.struct(F.lit(level_name(v, prefix)).alias("column_name"), indicator(col, v).alias("value")) for v in levels])
    return df.select(key, F.inline(cells))


# ---------------------------------------------------------------------------
# PCA: centred, unwhitened scores, components signed by their largest loading.
# ---------------------------------------------------------------------------


@dataclass
class PcaFit:
    """A fitted principal component basis over named input columns."""

    columns: list[str]
    mean: np.ndarray  # (d,)
    components: np.ndarray  # (d, d): column j is component j, unit length
    variance: np.ndarray  # (d,) eigenvalues, decreasing

    @property
    def share(self) -> np.ndarray:
        total = float(self.variance.sum())
        return self.variance / total if total > 0 else np.zeros_like(self.variance)

    def kept(self, threshold: float = 0.95) -> int:
        """Fewest components whose cumulative share exceeds ``threshold``."""
        cumulative = np.cumsum(self.share)
        above = np.flatnonzero(cumulative > threshold)
        return int(above[0]) + 1 if len(above) else len(cumulative)

    def score_columns(self, n: int, prefix: str = "pca_") -> list[Column]:
        """Score expressions ``(x - mean) . component_j`` for the first ``n`` components."""
        out = []
        for j in range(n):
            terms = [
                (F.col(c).cast("double") - F.lit(float(self.mean[i]))) * F.lit(float(self.components[i, j]))
                for i, c in enumerate(self.columns)
                if self.components[i, j] != 0.0
            ]
            expr = terms[0] if terms else F.lit(0.0)
            for t in terms[1:]:
                expr = expr + t
            out.append(expr.alias(f"{prefix}{j}"))
        return out


def fit_pca(df: DataFrame, cols: Sequence[str]) -> PcaFit:
    """Fit all principal components of ``cols`` with MLlib's distributed covariance.

    Rows with a null input are skipped by the assembler.  The means and the
    d x d basis are the only values brought to the driver.
    """
    cols = list(cols)
    assembled = VectorAssembler(inputCols=cols, outputCol="_features", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    )
    d = len(cols)
    model = PCA(k=d, inputCol="_features", outputCol="_pca").fit(assembled)
    comps = model.pc.toArray().copy()
    variance = np.asarray(model.explainedVariance.toArray(), dtype=float)
    # Sign convention: the largest-magnitude coefficient of each component is positive.
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    mean = np.array([0.0 if means_row[c] is None else float(means_row[c]) for c in cols])
    return PcaFit(cols, mean, comps, variance)


def pca_scores(df: DataFrame, fit: PcaFit, keep: Sequence[str], n: int, prefix: str = "pca_") -> DataFrame:
    """Wide scores ``pca_0 .. pca_{n-1}`` alongside the ``keep`` columns."""
    return df.select(*keep, *fit.score_columns(n, prefix))
