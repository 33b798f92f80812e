"""Bottom-k sketches of word shingles, in DataFrame functions only.

A sketch is the sorted array of the k smallest distinct shingle hashes of a
text.  It tells how alike two texts are, how much of one is in the other and
how many distinct shingles there are, and the sketch of a whole follows from
those of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import pick, read_documents

WORDS_IN_SHINGLE = 5
SKETCH_SIZE = 128
#: Hashes are whole numbers below this bound.
HASH_RANGE = 2.0**63
#: Ranges of document keys for each shuffle partition, so that partitions fill evenly.
RANGES_PER_PARTITION = 8


def shingle_hashes(text: Column, words: int = WORDS_IN_SHINGLE) -> Column:
    """Hashes of all shingles of a text, repeats included.

    Letters are lower-cased and words are what white space separates.  A text
    with fewer words than a shingle is one shingle, an empty one too.
    """
    split = F.split(F.lower(F.btrim(text, F.lit(" \t\n\r\x0b\x0c"))), r"\s+")
    hashed = F.transform(split, lambda word: F.xxhash64(word))
    # Inside the one-element array the word hashes are a variable, computed once and not for each shingle.
    return F.element_at(F.transform(F.array(hashed), lambda h: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - words + 1, F.lit(1))),
        lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, words)), 1),
    )), 1)


def sketch(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The smallest distinct hashes in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * F.lit(HASH_RANGE) / F.element_at(a, size))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the distinct shingles of both texts that both have, from 0 to 1."""
    both = merge(a, b, size)
    return F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s distinct shingles that ``b`` has too, from 0 to 1."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.least(F.lit(1.0), shared / distinct_shingles(a, size))


def as_text(a: Column) -> Column:
    """The sketch as hexadecimal numbers with commas between."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), ",")


def _numbers(values: list[int]) -> Column:
    """A constant array of long values."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _place(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds lie below the key, by binary search."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    array = _numbers(bounds)
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(array, at + step - 1) < key, at + step).otherwise(at),
    )


def with_next(docs: DataFrame, *carried: str) -> DataFrame:
    """Each row's ``key`` and carried columns, with those of the next row in descending order of ``key`` as ``next_NAME``.

    The first row follows the last.  Null keys come last; rows of one key are
    ordered by their hash.  Keys are cut into ranges that end at existing keys,
    and the row after each range is copied into it, so one shuffle is enough.
    """
    n = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("order", F.coalesce("key", F.lit(-(2**63))))
    # The number of bounds depends on the session's partitions, not on the data.
    rough = sorted({int(x) for x in keyed.approxQuantile("order", [i / n for i in range(1, n)], 0.2 / n)}) or [0]
    tops = keyed.groupBy(_place(F.col("order"), rough).alias("range")).agg(F.max("order").alias("top")).collect()
    bounds = sorted(r.top for r in tops) or [0]

    range_ = F.col("range")
    is_top = F.get(_numbers(bounds), range_) == F.col("order")
    after = F.when(range_ == len(bounds) - 1, F.lit(0)).otherwise(range_ + 1)
    own = F.struct(range_.alias("at"), F.lit(False).alias("copied"))
    spread = keyed.withColumn("range", _place(F.col("order"), bounds)).select(
        "*", F.inline(F.when(is_top, F.array(own, F.struct(after.alias("at"), F.lit(True).alias("copied")))).otherwise(F.array(own)))
    )
    rows = Window.partitionBy("at").orderBy("copied", F.col("order").desc(), F.xxhash64(*carried))
    next_ = F.lead(F.struct(*carried)).over(rows)
    own = spread.select("key", *carried, "copied", next_.alias("next")).where("not copied")
    return own.select("key", *carried, *[F.col(f"next.{c}").alias(f"next_{c}") for c in carried])


def edited_likeness(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SKETCH_SIZE) -> DataFrame:
    """How alike each text's sketch is to the next text's and to that of an edited copy.

    The copy's last third is replaced by as many characters from the start of
    the next text in descending order of ``key``.  A null text is empty;
    repeated rows are all kept.  ``n_shingles`` estimates the distinct shingles.
    """
    rows = pick(docs, key=key, text=text).select(F.col("key").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("sketch", sketch(shingle_hashes(F.col("text")), size)), "text", "sketch")
    length = F.char_length("text")
    cut = F.floor(length / 3).cast("int")
    edited = rows.select(
        "*", length.cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), length - cut), F.substr("next_text", F.lit(1), cut)).alias("edited"),
    )
    edited = edited.withColumn("edited_sketch", sketch(shingle_hashes(F.col("edited")), size))
    own = F.col("sketch")
    return edited.select(
        F.col("key").alias(key), "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(own, F.col("edited_sketch"), size).alias("near_edited"),
        resemblance(own, F.col("next_sketch"), size).alias("near_next"),
        distinct_shingles(own, size).alias("n_shingles"),
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of the documents and of their edited copies, and how alike they are."""
    return edited_likeness(read_documents(spark, data_dir))
