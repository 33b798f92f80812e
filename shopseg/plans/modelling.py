"""Modelling-matrix jobs: standardisation, one-hot encoding and PCA of the
customer features, and the diagnostics of the principal components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.operators import features as FE
from shopseg.operators import transforms as TR
from shopseg.plans.features import LATER_END, LATER_START, build_customer_features, features_cte
from shopseg.sources.storage import materialize, read_version, table_location, write_version
from shopseg.sources.tables import Tables, load_tables

PERSON = FE.PERSON
# Features that enter the matrix unscaled, after the nine standardised ones.
UNSCALED_FEATURES = ["favorite_month", "last_review_score", "has_reviewed_last", "is_from_most_orders_state", "last_order_delay"]
CATEGORY = "main_favorite_category"


def scaled_features(features: DataFrame) -> DataFrame:
    """The nine standardised features per person (population deviation)."""
    return TR.standard_scale(features, FE.SCALED_FEATURES, keep=[PERSON])


@dataclass
class MatrixModel:
    """What the modelling matrix learns from one window, enough to encode any other."""

    scaling: list[tuple[float, float]]  # mean and population deviation of each standardised feature
    levels: list[str | None]
    pca: TR.PcaFit | None = None

    @property
    def columns(self) -> list[str]:
        return FE.SCALED_FEATURES + UNSCALED_FEATURES + [TR.level_name(v) for v in self.levels]

    def encode(self, features: DataFrame) -> DataFrame:
        """The feature table with nine columns standardised, and an indicator for each known main category.

        Nulls of numeric columns count as the mean, 0, and so does any value of
        a feature that never varied.  An unknown category has no indicator.
        """
        new = {c: F.coalesce(c, F.lit(0)) for c in UNSCALED_FEATURES}
        for c, (mean, deviation) in zip(FE.SCALED_FEATURES, self.scaling):
            scaled = (F.col(c).cast("double") - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
            new[c] = F.coalesce(scaled, F.lit(0.0))
        return TR.one_hot_wide(features.select(*FE.FEATURE_COLUMNS).withColumns(new), CATEGORY, self.levels)

    def with_scores(self, encoded: DataFrame) -> DataFrame:
        """Encoded rows with ``pca``, the scores on the components that explain over 95% of the variance."""
        return encoded.withColumn("pca", F.array(*self.pca.score_columns(self.pca.kept())))

    def save(self, spark: SparkSession, location: str) -> str:
        """Store the model as a table of one row, as the current version at ``location``."""
        pca = (self.pca.mean.tolist(), self.pca.components.tolist(), self.pca.variance.tolist())
        schema = "scaling array<array<double>>, levels array<string>, mean array<double>, components array<array<double>>, variance array<double>"
        return write_version(spark.createDataFrame([([list(x) for x in self.scaling], self.levels, *pca)], schema), location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> MatrixModel:
        row = read_version(spark, location).first()
        model = cls([tuple(x) for x in row.scaling], list(row.levels))
        model.pca = TR.PcaFit(model.columns, np.array(row.mean), np.array(row.components), np.array(row.variance))
        return model


@dataclass
class FeatureMatrix:
    """The modelling matrix of one window and what was fitted on it."""

    rows: DataFrame  # person, category, state, matrix columns
    model: MatrixModel

    @property
    def columns(self) -> list[str]:
        return self.model.columns

    @property
    def pca(self) -> TR.PcaFit:
        return self.model.pca

    def kept(self, threshold: float = 0.95) -> int:
        return self.pca.kept(threshold)

    def vectors(self) -> DataFrame:
        """Each person's scores on the kept components as a vector, written in the order of persons so that seeded fits repeat."""
        names = [f"pca_{j}" for j in range(self.kept())]
        scores = TR.pca_scores(self.rows, self.pca, [PERSON], len(names)).orderBy(PERSON)
        return materialize(VectorAssembler(inputCols=names, outputCol="features").transform(scores).select(PERSON, "features"))


def build_feature_matrix(features: DataFrame) -> FeatureMatrix:
    """The modelling matrix of the (already imputed) features: nine standardised
    columns, five unscaled columns, then one indicator per observed main
    category, with the PCA basis fitted on it.

    The matrix is materialised once, because the PCA fit, the means and the
    scoring each scan it.  ``features`` are scanned three times and so should be
    stored already.
    """
    values = [F.col(c).cast("double") for c in FE.SCALED_FEATURES]
    stats = features.agg(*[F.struct(F.avg(x), F.stddev_pop(x)) for x in values]).first()
    model = MatrixModel([tuple(x or 0.0 for x in pair) for pair in stats], TR.fit_levels(features, CATEGORY))
    matrix = materialize(model.encode(features))
    model.pca = TR.fit_pca(matrix, model.columns)
    return FeatureMatrix(matrix, model)


def _matrix(t: Tables) -> FeatureMatrix:
    return build_feature_matrix(materialize(build_customer_features(t)))


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine volume, spend, delivery, review and payment features, standardised."""
    return scaled_features(build_customer_features(load_tables(spark, data_dir)))


_SCALED_SELECT = ",\n".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in FE.SCALED_FEATURES
)

STANDARD_SCALE_FEATURES_SQL = features_cte() + f"SELECT customer_unique_id,\n{_SCALED_SELECT}\nFROM features"


def one_hot_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator row per person and observed main category level."""
    features = build_customer_features(load_tables(spark, data_dir))
    levels = TR.fit_levels(features, CATEGORY)
    return TR.one_hot_long(features, PERSON, CATEGORY, levels)


ONE_HOT_MAIN_CATEGORY_SQL = features_cte() + """,
levels AS (SELECT DISTINCT main_favorite_category AS level FROM features)
SELECT f.customer_unique_id, 'x0_' || coalesce(l.level, 'nan') AS column_name,
       CASE WHEN f.main_favorite_category IS NOT DISTINCT FROM l.level THEN 1.0 ELSE 0.0 END AS value
FROM features f, levels l
"""


def customer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling matrix with the scores on the kept principal components appended."""
    m = _matrix(load_tables(spark, data_dir))
    return m.model.with_scores(m.rows)


def later_feature_matrix(
    spark: SparkSession, data_dir: str, start=LATER_START, end=LATER_END, location: str | None = None
) -> DataFrame:
    """The features of all who bought in ``[start, end]`` in the matrix of the baseline.

    The baseline's categories, scaling and components are stored, and the later
    persons are encoded by what is read back, so both periods have the same columns.
    """
    t = load_tables(spark, data_dir)
    base = table_location(spark, "matrix_model", location, scope=data_dir)
    _matrix(t).model.save(spark, base)
    model = MatrixModel.load(spark, base)
    return model.with_scores(model.encode(build_customer_features(t, start, end)))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each person on the kept components, one row per person and component."""
    m = _matrix(load_tables(spark, data_dir))
    n = m.kept()
    scores = m.pca.score_columns(n)
    cells = F.array(*[F.struct(F.lit(j).alias("component"), s.alias("score")) for j, s in enumerate(scores)])
    return m.rows.select(PERSON, F.inline(cells))


def _spark_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share and running share of every component (the scree data).

    The table has one row per matrix column; it is built from the fitted
    model on the driver, which holds only the d eigenvalues.
    """
    m = _matrix(load_tables(spark, data_dir))
    share = m.pca.share * 100.0
    running = share.cumsum()
    rows = [(j + 1, float(share[j]), float(running[j])) for j in range(len(share))]
    return _spark_table(spark, rows, "rank int, explained_variance_percent double, cumulative_percent double")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input column's coefficient on every kept component, with the component's share."""
    m = _matrix(load_tables(spark, data_dir))
    n = m.kept()
    rows = [
        (feature, j, float(m.pca.components[i, j]), float(m.pca.share[j] * 100.0))
        for j in range(n)
        for i, feature in enumerate(m.columns)
    ]
    return _spark_table(spark, rows, "feature string, component int, loading double, variance_percent double")


def pca_factor_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates on the first two components, the main category as group, and the common extent."""
    m = _matrix(load_tables(spark, data_dir))
    axes = m.pca.score_columns(2)
    plane = m.rows.select(PERSON, axes[0].alias("x"), axes[1].alias("y"), F.col(CATEGORY).alias("grp"))
    extent = plane.agg(F.max(F.greatest(F.abs("x"), F.abs("y"))) * F.lit(1.1)).scalar()
    return plane.select(PERSON, "x", "y", "grp", extent.alias("extent"))
