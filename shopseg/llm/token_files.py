"""Token ids in flat binary files with 64-bit document offsets.

Documents are sorted by key and each task writes its range as three files:

* ``NAME.ids``: the ids one after another, little-endian, unsigned 16-bit when
  the vocabulary fits and 32-bit otherwise, each document closed by ``end_id``;
* ``NAME.offsets``: unsigned 64-bit, each document's first id in this file, then the total;
* ``NAME.keys``: signed 64-bit document keys (a null key is the lowest value).

The folder's ``index`` table lists the files in order.  Where a file starts
in the whole corpus follows from prefix sums over the index.  Files of a task
that was lost or repeated stay unlisted.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import open_store, pick, read_documents, shared_folder, text_blocks, texts_of
from shopseg.llm.tokenizing import text_encoder

NULL_KEY = -(2**63)
#: Ids read and handled at a time.
READ_IDS = 4 << 20


def write_token_files(
    docs: DataFrame, tokenizer: str, location: str | None = None, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> str:
    """Encode every text and write the files; returns the folder's URI.

    Null texts are empty, so a document has at least its end id.  Rows with a
    null key come first, equal keys are ordered by text, repeated rows are all kept.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "token_files", location)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        kind = "<u2" if len(encoder.n_bytes) <= 1 << 16 else "<u4"
        store, root = open_store(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        last = np.array([end_id], kind)
        n_docs, n_ids = 0, 0
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids_file,
            store.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
            store.open_output_stream(f"{root}/{name}.keys") as keys_file,
        ):
            for block in text_blocks(batches):
                encoded = encoder.encode(texts_of(block))
                lengths = np.array([len(ids) + 1 for ids in encoded], np.uint64)
                offsets_file.write((n_ids + np.cumsum(lengths) - lengths).astype("<u8").tobytes())
                keys_file.write(block.column("key").fill_null(NULL_KEY).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                ids_file.write(b"".join(part for ids in encoded for part in (ids.astype(kind).tobytes(), last.tobytes())))
                n_docs += len(encoded)
                n_ids += int(lengths.sum())
            offsets_file.write(np.array([n_ids], "<u8").tobytes())
        if n_docs:
            row = {"part": [TaskContext.get().partitionId()], "file": [name], "kind": [kind], "n_docs": [n_docs], "n_ids": [n_ids]}
            yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("part", pa.int64()), ("file", pa.string()), ("kind", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    rows = pick(docs, key=key, text=text).withColumn("key", F.col("key").cast("long"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, file string, kind string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/index")
    return folder


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder with the ids and documents before each (one row for each file)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/index")
    return index.select(
        "*",
        F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first_id"),
        F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("first_doc"),
    )


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``key``, ``start`` in the whole corpus, ``n_tokens``,
    ``ids_crc32`` of the ids as little-endian 32-bit integers and, if asked for, the ``ids``.
    """
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    if with_ids:
        schema = schema.append(pa.field("ids", pa.list_(pa.int64())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)

        def stored(name: str, kind: str) -> np.ndarray:
            with store.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read_buffer(), kind)

        for listed in (row for batch in batches for row in batch.to_pylist()):
            offsets = stored(f"{listed['file']}.offsets", "<u8").astype(np.int64)
            keys = stored(f"{listed['file']}.keys", "<i8")
            width = np.dtype(listed["kind"]).itemsize
            with store.open_input_file(f"{root}/{listed['file']}.ids") as file:
                first = 0
                while first < len(keys):
                    end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, side="right")) - 1)
                    end = min(end, len(keys))
                    at = offsets[first : end + 1]
                    ids = np.frombuffer(file.read_at(int(at[-1] - at[0]) * width, int(at[0]) * width), listed["kind"]).astype("<u4")
                    cuts = (at - at[0]).tolist()
                    key = keys[first:end]
                    columns = [
                        pa.array(key, pa.int64(), mask=key == NULL_KEY),
                        pa.array(at[:-1] + listed["first_id"], pa.int64()),
                        pa.array(np.diff(at), pa.int64()),
                        pa.array([zlib.crc32(ids[a:b].data) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    ]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                    first = end

    index = token_file_index(spark, folder)
    types = "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return index.repartition(max(1, index.count())).mapInArrow(read, types)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files and return, as read back, each document's place, length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = write_token_files(read_documents(spark, data_dir), tokenizer)
    return read_token_files(spark, folder, with_ids=False).withColumnRenamed("key", "doc_id")
