"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks.  In a round of D slots a source with t
tickets of D places t blocks: block i may not start before slot i*D/t and is due
by slot (i+1)*D/t.  Serving the released block that is due first keeps every
source less than one block from its share at any slot.  As the schedule
repeats, one round gives the slot of every block.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import read_documents

#: Tickets in a round, in all and for each source: target weights are rounded to shares of these.
TICKETS = 1000
TICKETS_PER_SOURCE = 100
DOCS_IN_BLOCK = 16
#: Without target weights, a source's weight is its number of documents to this power.
DAMPING = 0.7
ROWS_IN_BUCKET = 4096


def tickets(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in proportion to the weights, none for sources without weight.

    A source with a very small weight gets one ticket.  As there are many
    tickets for each source, all such together take a hundredth at most.
    """
    full = sum(w for w in weights.values() if w > 0)
    total = max(TICKETS, TICKETS_PER_SOURCE * len(weights))
    return {s: max(1, round(total * w / full)) for s, w in weights.items() if w > 0}


def round_of_slots(shares: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """Source, block number in the round and slot of every block of one round, earliest deadline first."""
    length = sum(shares.values())
    names = sorted(shares, key=lambda s: (s is None, s))
    blocks = sorted((i * length // shares[s], -(-(i + 1) * length // shares[s]), n, i) for n, s in enumerate(names) for i in range(shares[s]))
    released: list[tuple[int, int, int]] = []
    out, at = [], 0
    for slot in range(length):
        while at < len(blocks) and blocks[at][0] <= slot:
            heapq.heappush(released, blocks[at][1:])
            at += 1
        _, n, i = heapq.heappop(released)
        out.append((names[n], i, slot))
    return out


def mixing_order(
    docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", docs_in_block: int = DOCS_IN_BLOCK, seed: int = 42
) -> DataFrame:
    """``docs`` with two more columns to order by: ``slot``, the block's, and ``place`` in the block.

    Every row stays, once, but for those of sources without weight, which are
    left out.  A source's rows come in random order by ``seed``.  Once a source
    has run out, the others go on in proportion.  ``weights`` has the share of
    each source; without it all sources have a weight, by their size.  A null
    source is one of its own.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("slot", "place")
    columns = docs.columns
    rows = docs.toDF(*[f"_{i}" for i in range(len(columns))])
    rows = rows.withColumns({"source": F.col(f"_{columns.index(source)}").cast("string"), "turn": F.xxhash64(F.lit(seed), *rows.columns)})
    # One row for each source: their number is that of the weights a user would state.
    sizes = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    shares = tickets({s: (weights.get(s, 0) if weights else n**DAMPING) for s, n in sizes.items()})
    slots = [(s, i, slot, shares[s]) for s, i, slot in round_of_slots(shares)]
    order = docs.sparkSession.createDataFrame(pd.DataFrame(slots, columns=["s", "i", "slot_in_round", "share"]), "s string, i int, slot_in_round int, share int")

    buckets = max(1, sum(sizes.values()) // ROWS_IN_BUCKET)
    rows = rows.withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    # Rows of a source meet its share with their counts; one row for each source is small.
    shared = order.where("i = 0").select(F.col("s").alias("of"), "share")
    counts = rows.groupBy("source", "bucket").agg(F.count("*").alias("n")).join(F.broadcast(shared), F.col("source").eqNullSafe(F.col("of")))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"), "share")
    number = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("turn")) - 1
    rows = rows.withColumn("number", number)
    ranked = rows.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).drop("s", "b")
    rank = F.col("earlier") + F.col("number")
    ranked = ranked.select("*", F.floor(rank / docs_in_block).alias("block"), (rank % docs_in_block).cast("int").alias("place"))
    # One row for each ticket.
    placed = ranked.join(F.broadcast(order.drop("share")), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") % F.col("share") == F.col("i")))
    slot = F.floor(F.col("block") / F.col("share")) * sum(shares.values()) + F.col("slot_in_round")
    return placed.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(columns)], slot.alias("slot"), "place")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document comes in a mix of all sources with damped weights."""
    return mixing_order(read_documents(spark, data_dir)).select("doc_id", "source", "slot", "place")
