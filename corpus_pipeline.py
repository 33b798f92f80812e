"""From raw documents to sampled token ids, in five stages.

Low-quality documents go, one of each group of near-duplicates stays, secrets
are blanked out, the sources are mixed, and what is left is segmented.  Each
stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import by_position, read_documents
from shopseg.llm.mixing import mixing_order
from shopseg.llm.quality import judge_quality
from shopseg.llm.secrets import find_secrets, redact
from shopseg.llm.segmentations import sample_segmentations
from shopseg.llm.simhash import one_of_each_group, simhash_groups
from shopseg.sources.storage import materialize


def own_columns(docs: DataFrame) -> tuple[str, str]:
    """What `by_position` calls the id and the text."""
    return f"_{docs.columns.index('doc_id')}", f"_{docs.columns.index('text')}"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = judge_quality(docs).where("not kept").select("doc_id", "text_hash").distinct()
    own_id, own_text = own_columns(docs)
    same = F.col(own_id).eqNullSafe(F.col("doc_id")) & (F.xxhash64(own_text) == F.col("text_hash"))
    return by_position(docs).join(rejected, same, "left_anti").toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents are told apart by id and text, so different texts with one id both count.
    """
    own_id, own_text = own_columns(docs)
    named = by_position(docs).withColumns({"document": F.xxhash64(own_id, own_text), "order": F.coalesce(own_id, F.xxhash64(own_text))})
    groups = simhash_groups(named, words_in_shingle=4, max_bits=4, key="document", text=own_text)
    return one_of_each_group(named, groups, key="document", order="order").drop("document", "order").toDF(*docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    return redact(docs, find_secrets(docs)).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix, which ``slot`` and ``place`` keep for later readers."""
    return mixing_order(docs).orderBy("slot", "place")


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two random segmentations of each document as piece ids, with the document's ``slot`` and ``place`` in the mix."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), carried=("slot", "place"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", blank_out_secrets),
    ("source mix", mix_sources),
    ("segmentation", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
