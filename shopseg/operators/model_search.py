"""Tuning any MLlib estimator over any of its parameters.

Rows bring their fold in a column, so that a search gives the same answer
however the table is partitioned, and several searches can share their folds.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

#: Fits that run side by side; each is a series of small jobs that leaves cores idle.
FITS_AT_ONCE = 8


@dataclass
class Search:
    """The best candidate and its score, all candidates' mean scores over the folds, and the model fitted on all rows."""

    params: dict[str, Any]
    score: float
    scores: list[float]
    model: Model


def grid(**values: Sequence[Any]) -> list[dict[str, Any]]:
    """Every combination of the parameters' values, the first parameter changing slowest."""
    return [dict(zip(values, chosen)) for chosen in product(*values.values())]


def drawn(candidates: Sequence[dict[str, Any]], n: int, seed: int = 42) -> list[dict[str, Any]]:
    """``n`` different candidates (or all, if there are fewer) drawn at random, in their old order."""
    places = random.Random(seed).sample(range(len(candidates)), min(n, len(candidates)))
    return [candidates[i] for i in sorted(places)]


def search_estimator(
    train: DataFrame, estimator: Estimator, candidates: Sequence[dict[str, Any]], evaluator: Evaluator, folds: int, fold: str = "fold"
) -> Search:
    """Cross-validate every candidate and fit the best one on all of ``train``.

    A candidate maps names of the estimator's parameters to values; ``{}`` leaves
    the estimator as it is.  ``fold`` holds whole numbers from 0 to ``folds`` - 1.
    Of equally good candidates the first counts.  A fold without rows, or an
    unknown parameter, raises an error.
    """
    maps = [{estimator.getParam(name): value for name, value in c.items()} for c in candidates]
    found = CrossValidator(
        estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator, numFolds=folds, foldCol=fold, parallelism=FITS_AT_ONCE
    ).fit(train)
    scores = [float(s) for s in found.avgMetrics]
    place = scores.index((max if evaluator.isLargerBetter() else min)(scores))
    return Search(dict(candidates[place]), scores[place], scores, found.bestModel)
