"""K-means over whole-number vectors, with Spark's own column functions.

Every distance is exact integer arithmetic, so the clusters depend neither on
the partitioning nor on the order of the rows.  The centroids travel as
literals of the query; only their new values come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import pick
from shopseg.sources.storage import materialize

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``point``, every component x as floor(``scale`` * x).

    Rows whose vector is null, has another number of components, or holds a
    null, NaN or infinite one are left out.  Repeated rows are all kept.
    """
    rows = pick(vectors, key=key, vector=vector)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = rows.where((F.size("vector") == dimensions) & finite)
    return kept.select("key", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The points whose keys have the smallest hashes; fewer if there are fewer points."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    return [list(r.point) for r in points.orderBy(place, "point").select("point").limit(clusters).collect()]


def literal(centroids: list[list[int]]) -> Column:
    """The centroids as one constant of type ``array<array<bigint>>``."""
    return F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in centroid) + ")" for centroid in centroids) + ")")


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid; of equally near ones the smaller number."""

    def away(centroid: Column) -> Column:
        return F.aggregate(F.zip_with(point, centroid, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.transform(literal(centroids), lambda c, i: F.struct(away(c).alias("distance"), i.alias("cluster"))))


def moved_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as floor(sum / count) of its points, by component; one without points stays."""
    sums = points.select(nearest(F.col("point"), centroids)["cluster"].alias("cluster"), "point").groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.sum(F.col("point")[i]).alias(f"_{i}") for i in range(len(centroids[0]))]
    )
    moved = list(centroids)
    for row in sums.collect():
        moved[row.cluster] = [total // row.n for total in row[2:]]
    return moved


def centroid_clusters(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
    seed: int = 2, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """One row per usable vector: ``key``, ``cluster``, squared ``distance`` and the cluster's ``centroid``.

    See `whole_vectors` for the vectors left out; without any the result is
    empty.  Vectors so long that a squared distance has no 64-bit value raise an error.
    """
    points = materialize(whole_vectors(vectors, dimensions, scale, key, vector), "whole_vectors")
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        return points.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("point").alias("centroid"))
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)
    found = points.select("key", nearest(F.col("point"), centroids).alias("near"))
    return found.select(F.col("key").alias(key), "near.cluster", "near.distance", literal(centroids)[F.col("near.cluster")].alias("centroid"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings, with the squared distances summed over each cluster and over all."""
    found = centroid_clusters(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    found = materialize(found.select("vec_id", "cluster", "distance", digest.alias("centroid_sha256")), "clusters")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = F.create_map(*[F.lit(x) for pair in sums.items() for x in pair])[F.col("cluster")] if sums else F.lit(0)
    return found.select(
        "vec_id", "cluster", "distance", of_cluster.cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256",
    )
