"""Where jobs keep what they write, and how they cut long lineages.

Written tables and reliable checkpoints go under the shared folder named by
the session's ``spark.checkpoint.dir`` setting, which on a cluster points at
storage every executor can reach.  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str | None:
    """The shared folder from ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir.rstrip("/") if sc_dir else None


def table_location(spark: SparkSession, name: str, location: str | None = None, scope: str | None = None) -> str:
    """Folder of written table ``name``: ``location`` when given, else under the shared
    folder, else under the session's warehouse folder.

    ``scope`` (typically the input folder) keeps tables built from different
    inputs apart: its digest is appended to the table name.
    """
    if location:
        return location.rstrip("/")
    if scope:
        name = f"{name}-{hashlib.sha1(scope.rstrip('/').encode('utf-8')).hexdigest()[:10]}"
    base = shared_dir(spark)
    if base:
        return f"{base}/tables/{name}"
    # Without a shared folder, tables go where the session keeps managed tables.
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse:
        raise ValueError(f"no location for table {name!r}: pass one, or set spark.checkpoint.dir")
    return f"{warehouse.rstrip('/')}/shopseg/{name}"


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate output under the shared folder."""
    return table_location(spark, f"_runs/{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage", by: Sequence[str] = ()) -> DataFrame:
    """Cut the lineage of a table that several later passes will scan.

    With a shared folder the rows are written there as Parquet and read
    back: later passes read only the columns they need, and a lost executor
    costs a re-read, not a replay of the joins.  Without a shared folder the
    rows are persisted to executor memory and disk instead.  A read of some
    values of the columns ``by`` opens only their files.
    """
    spark = df.sparkSession
    if shared_dir(spark):
        path = run_location(spark, name)
        df.write.partitionBy(*by).parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _fs(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path, whatever its scheme or the session's default."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


# ---------------------------------------------------------------------------
# Versioned tables: each write goes to a new folder; a commit marker names it.
# ---------------------------------------------------------------------------


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that must not exist yet (creation is the atomic commit)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def current_sequence(spark: SparkSession, location: str) -> int:
    """Number of the latest committed version, 0 if there is none."""
    commits = [n for n in _list_names(spark, f"{location}/_commits") if n.endswith(".commit")]
    return max((int(n.removesuffix(".commit")) for n in commits), default=0)


def current_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the latest committed version of a versioned table, or None."""
    seq = current_sequence(spark, location)
    if not seq:
        return None
    name = spark.read.text(f"{location}/_commits/{seq:012d}.commit").first()[0]
    return f"{location}/{name}"


def new_version(spark: SparkSession, location: str, after: int | None = None) -> tuple[int, str]:
    """Number and fresh folder of the version that follows number ``after`` (default: the latest)."""
    seq = (current_sequence(spark, location) if after is None else after) + 1
    return seq, f"{location}/{seq:012d}-{uuid.uuid4().hex[:12]}"


def commit_version(spark: SparkSession, location: str, seq: int, folder: str) -> str:
    """Make ``folder`` the current version; the second of two writers with one number fails."""
    create_marker(spark, f"{location}/_commits/{seq:012d}.commit", folder.rsplit("/", 1)[1])
    return folder


def write_version(df: DataFrame, location: str, after: int | None = None) -> str:
    """Write ``df`` as the version that follows number ``after`` (default: the latest) and commit it.

    The rows go to a fresh folder first; only when that write has finished is
    the commit marker created.  A run stopped before the marker leaves the
    previous version current, so readers see the old table or the new one,
    never a mix.  The marker's name is the version's number, so of two writers
    that start from the same version the second one fails.
    """
    seq, folder = new_version(df.sparkSession, location, after)
    df.write.mode("errorifexists").parquet(folder)
    return commit_version(df.sparkSession, location, seq, folder)


def read_version(spark: SparkSession, location: str) -> DataFrame | None:
    path = current_version(spark, location)
    return spark.read.parquet(path) if path else None
