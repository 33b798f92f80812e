"""Helpers shared by the text operators: choosing columns, bounded blocks of text, shared files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.sources.storage import run_location

#: Text a task turns into Python objects at a time.
BLOCK_BYTES = 2 << 20


def by_position(df: DataFrame) -> DataFrame:
    """``df`` with its columns named ``_0``, ``_1``, ..., so that none is called like an operator's own."""
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """The named columns (new name = old name) and nothing else.

    Columns are found by exact name and position, so further columns whose
    names differ only in case, or equal an operator's own columns, do no harm.
    """
    return by_position(df).select(*[F.col(f"_{df.columns.index(old)}").alias(new) for new, old in columns.items()])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def shared_folder(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Full URI of a folder for files that tasks write themselves.

    A fresh folder under the session's shared folder unless ``location`` names one.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location or run_location(spark, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return store.makeQualified(path).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, for use inside tasks; local files are memory-mapped."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)
