"""Segmentation jobs: k-means segments, the elbow sweep, cluster descriptions,
agreement metrics and the stability of k-means across initialisations.

The rule-based labellings used by the description and agreement reports are
spend bands (under 100, 100 to 300, 300 and more of ``total_spent``) and
quarter-of-year bands of ``favorite_month``; they give every report a
labelling that does not depend on a random fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.functions import columns as C
from shopseg.operators import clustering as CL
from shopseg.operators import features as FE
from shopseg.operators import metrics as ME
from shopseg.operators.facts import BASELINE_END, BASELINE_START
from shopseg.plans.features import LATER_END, LATER_START, build_customer_features, build_period_features, features_cte
from shopseg.plans.modelling import build_feature_matrix, scaled_features
from shopseg.sources.storage import materialize, table_location, write_version
from shopseg.sources.tables import Tables, load_tables

PERSON = FE.PERSON
SEGMENTS = 4
ELBOW_KS = list(range(2, 11))
STABILITY_SEEDS = [42, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
SPEND_ORDER_DIM = FE.SCALED_FEATURES.index("total_spent")


def spend_bands(features: DataFrame) -> DataFrame:
    """Spend band per person: 0 below 100, 1 from 100 to under 300, 2 from 300."""
    return features.select(PERSON, C.spend_band("total_spent").alias("label"))


def month_bands(features: DataFrame) -> DataFrame:
    """Quarter of the favourite month per person (0 to 3)."""
    return features.select(PERSON, C.month_band("favorite_month").alias("label"))


def _labelled_points(t: Tables) -> tuple[DataFrame, DataFrame]:
    features = materialize(build_customer_features(t))
    points = scaled_features(features).join(spend_bands(features), PERSON)
    return features, points


def segment_vectors(features: DataFrame) -> DataFrame:
    """Vectors of the nine standardised features, sorted by person so seeded fits repeat.

    The vectors are checkpointed: every k-means iteration scans them, and a
    checkpoint turns each scan into a plain read instead of a replay of the
    scaling and the sort.  The sort's exchange lets adaptive execution pick
    the partition count from the data size.
    """
    scaled = scaled_features(features).orderBy(PERSON)
    return materialize(CL.assemble(scaled, FE.SCALED_FEATURES, keep=[PERSON]))


def best_segments(
    vectors: DataFrame, k: int = SEGMENTS, seed: int = 42, n_init: int = CL.STARTS, order_dim: int = 0, start: CL.KMeansFit | None = None
) -> DataFrame:
    """Segment per person, numbered by ascending centre of one component of the vectors.

    The best of ``n_init`` starts, or ``start`` if that is known already.  Raises ``ValueError`` if none of them fills k
    segments although there are at least k persons.
    """
    fit = CL.fit_kmeans(vectors, k, seed=seed, n_init=n_init, start=start)
    if fit.filled < k <= vectors.count():
        raise ValueError(f"k-means filled {fit.filled} of {k} segments in {n_init} starts")
    return CL.ordered_labels(fit, vectors, [PERSON], order_dim)


def kmeans_labels(features: DataFrame, k: int = SEGMENTS, seed: int = 42, n_init: int = CL.STARTS) -> DataFrame:
    """Segment per person, numbered by ascending centre of standardised ``total_spent``."""
    return best_segments(segment_vectors(features), k, seed, n_init, SPEND_ORDER_DIM)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """Four Euclidean k-means segments of the standardised features, one row per person."""
    features = materialize(build_customer_features(load_tables(spark, data_dir)))
    return kmeans_labels(features, k, seed)


def segment_rescoring(
    spark: SparkSession, data_dir: str, start=LATER_START, end=LATER_END, location: str | None = None
) -> DataFrame:
    """Segments of the baseline persons, and of all who bought in ``[start, end]``, without a new fit.

    The baseline's scaling and segment means are stored as a new version of
    the model table; later persons are scored from what is stored.
    """
    t = load_tables(spark, data_dir)
    baseline, later = build_period_features(t, (BASELINE_START, BASELINE_END), (start, end))
    baseline = materialize(baseline)
    labels = materialize(kmeans_labels(baseline))
    base = table_location(spark, "segment_model", location, scope=data_dir)
    model = spark.read.parquet(write_version(CL.segment_model(baseline, labels, PERSON, FE.SCALED_FEATURES), base))
    current = CL.score_segments(later, model, PERSON, FE.SCALED_FEATURES)
    return labels.withColumnRenamed("segment", "baseline_segment").join(
        current.withColumnRenamed("segment", "current_segment"), PERSON, "full"
    )


def kmeans_elbow(spark: SparkSession, data_dir: str, ks: list[int] | None = None, seed: int = 42) -> DataFrame:
    """Distortion of k-means for each candidate k on the standardised features, with the knee flagged."""
    features = materialize(build_customer_features(load_tables(spark, data_dir)))
    vectors = segment_vectors(features)
    rows, best = CL.elbow(vectors, ks or ELBOW_KS, seed=seed)
    table = [(k, cost, k == best) for k, cost, _ in rows]
    return spark.createDataFrame(table, "k int, distortion double, is_knee boolean")


def kmeans_segmentation(spark: SparkSession, data_dir: str, ks: list[int] | None = None, seed: int = 42) -> DataFrame:
    """Segments on the principal component scores, with k chosen by the elbow (4 if no knee)."""
    features = materialize(build_customer_features(load_tables(spark, data_dir)))
    vectors = build_feature_matrix(features).vectors()
    starts: dict[int, CL.KMeansFit] = {}
    k = CL.elbow(vectors, ks or ELBOW_KS, seed=seed, best=starts)[1] or SEGMENTS
    return best_segments(vectors, k, seed, start=starts.get(k)).select(PERSON, "segment", F.lit(k).alias("k"))


def segment_succession(
    spark: SparkSession, data_dir: str, start=LATER_START, end=LATER_END, location: str | None = None
) -> DataFrame:
    """Persons in each pair of a baseline segment and a segment of a new fit on ``[start, end]``.

    ``is_successor`` marks which new segment continues which old one: each once,
    with the most persons in all.  The new segmentation is stored per person
    with ``segment`` numbered like the old segment it continues.
    """
    t = load_tables(spark, data_dir)
    periods = build_period_features(t, (BASELINE_START, BASELINE_END), (start, end))
    old, new = (materialize(kmeans_labels(materialize(features))) for features in periods)
    cells = ME.contingency(old, new, PERSON, "segment", "segment").collect()
    persons = np.zeros((SEGMENTS, SEGMENTS), np.int64)
    for cell in cells:
        persons[cell.u, cell.v] = cell.n
    successor = CL.succession(persons)
    numbers = F.create_map(*[F.lit(x) for old_number, new_number in enumerate(successor) for x in (new_number, old_number)])
    named = new.select(PERSON, numbers[F.col("segment")].alias("segment"), F.col("segment").alias("new_segment"))
    write_version(named, table_location(spark, "succeeding_segments", location, scope=data_dir))
    rows = [(i, j, int(persons[i, j]), successor[i] == j) for i in range(SEGMENTS) for j in range(SEGMENTS)]
    return spark.createDataFrame(rows, "old_segment int, new_segment int, persons bigint, is_successor boolean")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-label sum of squared distances for the spend-band labelling."""
    _, points = _labelled_points(load_tables(spark, data_dir))
    return CL.cluster_inertia(points, FE.SCALED_FEATURES, "label")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric feature per spend band."""
    features = build_customer_features(load_tables(spark, data_dir))
    labelled = features.withColumn("label", C.spend_band("total_spent"))
    return CL.cluster_profiles(labelled, "label", FE.NUMERIC_FEATURES)


def cluster_profiles_minmax(spark: SparkSession, data_dir: str, clusters: tuple[int, ...] = (0, 1, 2, 3, 4)) -> DataFrame:
    """Spend-band means scaled 0-1 per feature across bands, for the chosen bands."""
    return CL.cluster_profiles_minmax(cluster_profiles(spark, data_dir), clusters)


def intercluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and centre distances of every pair of spend bands."""
    _, points = _labelled_points(load_tables(spark, data_dir))
    return CL.intercluster_distances(points, FE.SCALED_FEATURES, "label")


def _band_cells(t: Tables) -> DataFrame:
    """Contingency table of spend bands against month bands, checkpointed.

    The table has at most 3 x 4 rows; the metrics read it several times, so
    it is computed once instead of replaying the feature plan each time.
    """
    features = build_customer_features(t)
    return materialize(ME.contingency(spend_bands(features), month_bands(features), PERSON, "label", "label"))


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI of the spend-band labelling against the month-band labelling."""
    return ME.adjusted_rand_index(_band_cells(load_tables(spark, data_dir)))


def homogeneity_completeness_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogeneity, completeness and V-measure of the spend bands against the month bands."""
    return ME.homogeneity_completeness_v(_band_cells(load_tables(spark, data_dir)))


def adjusted_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information, its expectation and the adjusted value for the two band labellings."""
    return ME.adjusted_mutual_info(_band_cells(load_tables(spark, data_dir)))


def silhouette_sampled(spark: SparkSession, data_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    """Mean silhouette of the spend bands in the fixed 300-person sample."""
    features, points = _labelled_points(load_tables(spark, data_dir))
    return ME.silhouette_sampled(points, PERSON, FE.SCALED_FEATURES, points, "label", n=n, seed=seed)


def kmeans_seed_stability(
    spark: SparkSession, data_dir: str, k: int = SEGMENTS, seeds: list[int] | None = None
) -> DataFrame:
    """Refit k-means under several seeds against a frozen seed-42 baseline.

    Each run has as many starts as the baseline.  Per run: seed, seconds that tasks
    spent on its fits, inertia, homogeneity, completeness, V-measure, ARI and AMI
    against the baseline labels, and the silhouette of the run's labels on the
    unscaled features in the fixed sample.  All runs' labels are scored
    together, grouped by run.
    """
    seeds = seeds or STABILITY_SEEDS
    features = materialize(build_customer_features(load_tables(spark, data_dir)))
    vectors = segment_vectors(features)
    baseline_fit, *fits = CL.best_fits([(vectors, k, seed) for seed in [42, *seeds]])
    baseline = materialize(CL.ordered_labels(baseline_fit, vectors, [PERSON], SPEND_ORDER_DIM), "baseline_segments")
    runs = [(run, seed, fit.seconds, fit.cost) for run, (seed, fit) in enumerate(zip(seeds, fits))]
    labels = materialize(vectors.select(PERSON, CL.label_runs(fits, SPEND_ORDER_DIM).alias("segments")))
    cells = materialize(ME.contingency_of_runs(baseline, labels, PERSON, "segment", "segments", "run"))
    run_labels = labels.join(ME.sample_keys(features, PERSON), PERSON, "left_semi").select(PERSON, F.posexplode("segments").alias("run", "segment"))
    hcv = ME.homogeneity_completeness_v(cells, ["run"])
    ari = ME.adjusted_rand_index(cells, ["run"]).select("run", "ari")
    ami = ME.adjusted_mutual_info(cells, ["run"]).select("run", "ami")
    sil = ME.silhouette_sampled(
        features, PERSON, FE.SCALED_FEATURES, run_labels, "segment", group_cols=["run"]
    ).select("run", "silhouette")
    info = spark.createDataFrame(runs, "run int, seed int, fit_seconds double, inertia double")
    out = info.join(hcv, "run").join(ari, "run").join(ami, "run").join(sil, "run", "left")
    return out.select(
        "run", "seed", "fit_seconds", "inertia", "homogeneity", "completeness", "v_measure", "ari", "ami", "silhouette"
    )


# ---------------------------------------------------------------------------
# SQL statements of the label-based reports.
# ---------------------------------------------------------------------------

_BANDS_CTE = features_cte() + """,
bands AS (
  SELECT customer_unique_id,
         CASE WHEN total_spent < 100 THEN 0 WHEN total_spent < 300 THEN 1 ELSE 2 END AS u,
         CAST(floor((favorite_month - 1) / 3) AS INTEGER) AS v,
         CASE WHEN total_spent < 100 THEN 0 WHEN total_spent < 300 THEN 1 ELSE 2 END AS label
  FROM features),
cells AS (SELECT u, v, count(*) AS n FROM bands GROUP BY u, v),
mu AS (SELECT u, sum(n) AS a FROM cells GROUP BY u),
mv AS (SELECT v, sum(n) AS b FROM cells GROUP BY v),
tot AS (SELECT CAST(sum(n) AS DOUBLE) AS total FROM cells)
"""

ADJUSTED_RAND_INDEX_SQL = _BANDS_CTE + """,
s AS (SELECT sum(n * (n - 1) / 2.0) AS S FROM cells),
a AS (SELECT sum(a * (a - 1) / 2.0) AS A FROM mu),
b AS (SELECT sum(b * (b - 1) / 2.0) AS B FROM mv)
SELECT CAST(total AS BIGINT) AS persons,
       CASE WHEN abs((A + B) / 2 - A * B / (total * (total - 1) / 2)) < 1e-12 THEN 1.0
            ELSE (S - A * B / (total * (total - 1) / 2)) / ((A + B) / 2 - A * B / (total * (total - 1) / 2)) END AS ari
FROM s, a, b, tot
"""

_ENTROPY_CTE = _BANDS_CTE + """,
mi AS (SELECT sum(n / total * ln(total * n / (a * b))) AS mi FROM cells JOIN mu USING (u) JOIN mv USING (v), tot),
hu AS (SELECT -sum(a / total * ln(a / total)) AS h_u FROM mu, tot),
hv AS (SELECT -sum(b / total * ln(b / total)) AS h_v FROM mv, tot)
"""

HOMOGENEITY_COMPLETENESS_V_SQL = _ENTROPY_CTE + """,
hc AS (SELECT CASE WHEN h_u <= 0 THEN 1.0 ELSE mi / h_u END AS homogeneity,
              CASE WHEN h_v <= 0 THEN 1.0 ELSE mi / h_v END AS completeness FROM mi, hu, hv)
SELECT homogeneity, completeness,
       CASE WHEN homogeneity + completeness <= 0 THEN 0.0
            ELSE 2 * homogeneity * completeness / (homogeneity + completeness) END AS v_measure
FROM hc
"""

ADJUSTED_MUTUAL_INFO_SQL = _ENTROPY_CTE + """,
pairs AS (SELECT a, b, total FROM mu, mv, tot),
terms AS (
  SELECT a, b, total, x FROM pairs, LATERAL (SELECT unnest(range(CAST(greatest(1, a + b - total) AS BIGINT),
                                                       CAST(least(a, b) AS BIGINT) + 1)) AS x)),
emi AS (
  SELECT coalesce(sum(exp(lgamma(a + 1) + lgamma(total - a + 1) + lgamma(b + 1) + lgamma(total - b + 1) - lgamma(total + 1)
                          - lgamma(x + 1) - lgamma(a - x + 1) - lgamma(b - x + 1) - lgamma(total - a - b + x + 1))
                      * (x / total) * ln(total * x / (a * b))), 0) AS emi
  FROM terms)
SELECT mi, emi,
       CASE WHEN h_u <= 0 AND h_v <= 0 THEN 1.0 ELSE (mi - emi) / ((h_u + h_v) / 2 - emi) END AS ami
FROM mi, hu, hv, emi
"""

_POINTS_CTE = features_cte() + """,
scaled AS (
  SELECT customer_unique_id,
         CASE WHEN total_spent < 100 THEN 0 WHEN total_spent < 300 THEN 1 ELSE 2 END AS label,
""" + ",\n".join(
    f"coalesce(CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END, 0.0) AS {c}"
    for c in FE.SCALED_FEATURES
) + """
  FROM features)
"""

CLUSTER_INERTIA_SQL = _POINTS_CTE + "SELECT label, count(*) AS size, " + " + ".join(
    f"coalesce(count(*) * var_pop({c}), 0)" for c in FE.SCALED_FEATURES
) + " AS inertia FROM scaled GROUP BY label"

_PROFILES_CTE = features_cte() + """,
labelled AS (SELECT *, CASE WHEN total_spent < 100 THEN 0 WHEN total_spent < 300 THEN 1 ELSE 2 END AS label
             FROM features),
prof AS (
""" + "\nUNION ALL\n".join(
    f"SELECT label, '{c}' AS feature, avg({c}) AS mean_value FROM labelled GROUP BY label" for c in FE.NUMERIC_FEATURES
) + ")\n"

CLUSTER_PROFILES_SQL = _PROFILES_CTE + "SELECT label, feature, mean_value FROM prof"

CLUSTER_PROFILES_MINMAX_SQL = _PROFILES_CTE + """
SELECT label, feature, scaled FROM (
  SELECT label, feature,
         CASE WHEN max(mean_value) OVER w = min(mean_value) OVER w THEN 0.0
              ELSE (mean_value - min(mean_value) OVER w) / (max(mean_value) OVER w - min(mean_value) OVER w) END
           AS scaled
  FROM prof WHERE feature NOT LIKE 'pca%'
  WINDOW w AS (PARTITION BY feature))
WHERE label IN (0, 1, 2, 3, 4)
"""

INTERCLUSTER_DISTANCES_SQL = _POINTS_CTE + """,
centres AS (SELECT label, count(*) AS size, """ + ", ".join(f"avg({c}) AS {c}" for c in FE.SCALED_FEATURES) + """
            FROM scaled GROUP BY label)
SELECT a.label AS label_a, b.label AS label_b, a.size AS size_a, b.size AS size_b,
       sqrt(""" + " + ".join(f"(a.{c} - b.{c}) ^ 2" for c in FE.SCALED_FEATURES) + """) AS distance
FROM centres a JOIN centres b ON a.label < b.label
"""

_HASH = "CAST(('0x' || substr(md5('42:' || customer_unique_id), 1, 8)) AS UBIGINT)"

SILHOUETTE_SAMPLED_SQL = _POINTS_CTE + f""",
samp AS (SELECT * FROM scaled ORDER BY {_HASH}, customer_unique_id LIMIT 300),
pairs AS (
  SELECT a.customer_unique_id AS i, a.label AS li, b.label AS lj,
         sqrt(""" + " + ".join(f"(a.{c} - b.{c}) ^ 2" for c in FE.SCALED_FEATURES) + """) AS d
  FROM samp a JOIN samp b ON a.customer_unique_id <> b.customer_unique_id),
per AS (SELECT i, li, lj, avg(d) AS md FROM pairs GROUP BY i, li, lj),
ab AS (SELECT i, max(CASE WHEN lj = li THEN md END) AS a, min(CASE WHEN lj <> li THEN md END) AS b
       FROM per GROUP BY i),
s AS (
  SELECT CASE WHEN ab.a IS NULL THEN 0.0
              WHEN greatest(ab.a, ab.b) = 0 THEN 0.0
              ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM samp LEFT JOIN ab ON ab.i = samp.customer_unique_id)
SELECT (SELECT count(*) FROM samp) AS sample_size,
       CASE WHEN (SELECT count(DISTINCT label) FROM samp) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s
"""
