"""Linear regression with held-out evaluation and cross-validated ridge penalties.

Least squares only needs the sufficient statistics ``X'X``, ``X'y``, ``y'y``
and ``n``.  One grouped aggregation computes them for the test set and for
every cross-validation fold at once; the (d+1) x (d+1) matrices are the only
values that reach the driver, where each candidate penalty is solved for
every fold by subtracting that fold's statistics from the training total.
A whole grid search is therefore one pass over the data, however many
penalties and folds it tries, and validation errors come from the held-out
fold's own statistics rather than a second scoring pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopseg.functions import columns as C

TEST_MODULUS = 4
FOLDS = 5


def split_columns(key: str, seed: int = 42, test_modulus: int = TEST_MODULUS, folds: int = FOLDS) -> dict[str, Column]:
    """``is_test`` when the seeded hash is divisible by ``test_modulus``; training ``fold`` = (h div m) mod folds."""
    h = C.seeded_hash(key, seed)
    return {
        "is_test": (h % test_modulus) == 0,
        "fold": F.when((h % test_modulus) != 0, (F.floor(h / test_modulus) % folds).cast("int")),
    }


@dataclass
class Moments:
    """Sufficient statistics of one row set: X includes a leading intercept column."""

    xx: np.ndarray
    xy: np.ndarray
    yy: float
    n: int
    y_sum: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.xx + other.xx, self.xy + other.xy, self.yy + other.yy, self.n + other.n, self.y_sum + other.y_sum)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.xx - other.xx, self.xy - other.xy, self.yy - other.yy, self.n - other.n, self.y_sum - other.y_sum)

    def sse(self, beta: np.ndarray) -> float:
        """Sum of squared errors of ``beta`` on these rows, from the moments alone."""
        return float(self.yy - 2.0 * beta @ self.xy + beta @ self.xx @ beta)

    def sst(self) -> float:
        return float(self.yy - self.y_sum * self.y_sum / self.n) if self.n else 0.0


def grouped_moments(df: DataFrame, features: Sequence[str], target: str, group_col: str) -> dict[object, Moments]:
    """Moments per value of ``group_col`` in one aggregation (rows with a null input are skipped)."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    complete = df.dropna(subset=[*features, target])
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy"), F.sum(y).alias("ys")]
    for i in range(d):
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
        for j in range(i, d):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    out = {}
    for row in complete.groupBy(group_col).agg(*aggs).collect():
        xx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(d)])
        out[row[group_col]] = Moments(xx, xy, float(row["yy"] or 0.0), int(row["n"]), float(row["ys"] or 0.0))
    return out


def solve(m: Moments, alpha: float = 0.0) -> np.ndarray:
    """Minimiser of ``SSE + alpha * |coefficients|^2``; the intercept is not penalised."""
    penalty = np.eye(m.xx.shape[0]) * alpha
    penalty[0, 0] = 0.0
    return np.linalg.lstsq(m.xx + penalty, m.xy, rcond=None)[0]


def held_out_scores(test: Moments, beta: np.ndarray) -> tuple[float, float]:
    """(r2, rmse) of ``beta`` on the test rows."""
    sse = test.sse(beta)
    sst = test.sst()
    r2 = 1.0 - sse / sst if sst > 0 else float("nan")
    return r2, math.sqrt(max(sse, 0.0) / test.n) if test.n else float("nan")


def total(parts) -> Moments:
    """Sum of several row sets' moments."""
    parts = list(parts)
    out = Moments(np.zeros_like(parts[0].xx), np.zeros_like(parts[0].xy), 0.0, 0, 0.0)
    for p in parts:
        out = out + p
    return out


def cross_validate(folds: dict[int, Moments], alphas: Sequence[float]) -> list[tuple[float, float]]:
    """Mean over folds of minus the fold's mean squared error, for each penalty."""
    total_moments = total(folds.values())
    scores = []
    for alpha in alphas:
        per_fold = []
        for held in folds.values():
            beta = solve(total_moments - held, alpha)
            per_fold.append(-held.sse(beta) / held.n if held.n else float("nan"))
        scores.append((float(alpha), float(np.mean(per_fold))))
    return scores


def best_alpha(scores: Sequence[tuple[float, float]]) -> tuple[float, float]:
    """Highest CV score; ties go to the smaller penalty."""
    return max(scores, key=lambda s: (s[1], -s[0]))


#: Scores this close relative to their size are equal.
SAME_SCORE = 1e-9


def solve_elastic(m: Moments, penalty: float, mix: float, tol: float = 1e-13, max_rounds: int = 100_000) -> np.ndarray:
    """Minimiser of ``SSE / (2n) + penalty * (mix |w|_1 + (1 - mix) / 2 |w|^2)`` with a free intercept.

    Coordinate descent on the moments, so a fit needs no pass over the rows.
    """
    if not penalty:
        return solve(m)
    means, y_mean = m.xx[0, 1:] / m.n, m.y_sum / m.n
    inner = m.xx[1:, 1:] / m.n - np.outer(means, means)
    outer = m.xy[1:] / m.n - means * y_mean
    w = np.zeros(len(means))
    for _ in range(max_rounds):
        before = w.copy()
        for j in range(len(w)):
            rest = outer[j] - inner[j] @ w + inner[j, j] * w[j]
            size = inner[j, j] + penalty * (1 - mix)
            w[j] = np.sign(rest) * max(abs(rest) - penalty * mix, 0.0) / size if size > 0 else 0.0
        if np.abs(w - before).max() <= tol * max(1.0, np.abs(w).max()):
            break
    return np.concatenate([[y_mean - means @ w], w])


def first_best(scores: Sequence[float]) -> int:
    """Place of the highest score; the first of equal ones."""
    top = max(scores)
    return next(i for i, s in enumerate(scores) if s >= top - SAME_SCORE * abs(top))


def search(folds: dict[int, Moments], candidates: Sequence[Any], fit: Callable[[Moments, Any], np.ndarray]) -> tuple[Any, float]:
    """The candidate with the highest mean over folds of minus the mean squared error, and that score.

    ``fit`` gives the coefficients of one candidate from the moments of a
    training set, so any linear model can be tuned over any parameters.  Of
    equally good candidates the first counts.
    """
    whole = total(folds.values())
    scores = [float(np.mean([-held.sse(fit(whole - held, c)) / held.n for held in folds.values()])) for c in candidates]
    best = first_best(scores)
    return candidates[best], scores[best]


def random_alphas(n: int = 10, seed: int = 42, low: float = 1e-3, high: float = 1e3) -> list[float]:
    """``n`` penalties drawn log-uniformly from ``[low, high]`` with a fixed seed."""
    rng = np.random.default_rng(seed)
    return [float(v) for v in np.exp(rng.uniform(math.log(low), math.log(high), n))]


def fit_penalised(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    alpha: float,
    l1_ratio: float = 1.0,
    max_iter: int = 500,
):
    """Lasso (``l1_ratio`` 1) or elastic net with MLlib's distributed L-BFGS/OWL-QN solver.

    Minimises ``SSE / (2n) + alpha * (l1_ratio |w|_1 + (1 - l1_ratio) / 2 |w|^2)`` on
    unstandardised features, with an unpenalised intercept.  Returns the
    fitted MLlib model; these penalties have no closed form, so the
    moments shortcut does not apply.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="skip").transform(train)
    assembled = assembled.where(F.col(target).isNotNull())
    # MLlib divides the squared penalty, but not the absolute one, by the label's deviation.
    deviation = assembled.agg(F.stddev_samp(target)).first()[0] or 1.0
    absolute, squared = alpha * l1_ratio, alpha * (1 - l1_ratio) * deviation
    estimator = LinearRegression(
        featuresCol="_x",
        labelCol=target,
        regParam=absolute + squared,
        elasticNetParam=absolute / (absolute + squared) if alpha else 0.0,
        standardization=False,
        solver="l-bfgs",
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
    )
    return estimator.fit(assembled)
