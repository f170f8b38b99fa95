"""Sharding: cut documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and spread evenly over
the whole order by their fractional rank. Equal cuts of that order hold each
source in its overall share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import ranked

SHARDS = 24


def shuffle_place(seed: int) -> Column:
    """A number from 0 to 1 by a seeded hash of the row's doc_id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11, order: str | None = None) -> DataFrame:
    """Give every row a shard and a slot in it.

    ``docs`` needs ``doc_id`` and ``source``; its other columns are carried
    along, but ``shard`` and ``slot`` replace columns of those names. Row counts of shards are
    at most one apart, and slots run from 0 without gaps. A null source is a
    source of its own. Equal doc_ids are ordered arbitrarily next to each other.
    ``order`` names a column that numbers the rows from 0 without gaps; the slots
    of each shard then follow it, while the shards hold the same rows as without it.
    """
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"), shuffle_place(seed).alias("shuffle_place"))
    rows = ranked(rows, ["source"], ["shuffle_place", "doc_id"], F.col("shuffle_place"), "source_rank")
    sizes = docs.groupBy("source").agg(F.count("*").alias("in_source")).withColumnRenamed("source", "of_source")
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("of_source")))
    rows = rows.withColumn("share", (F.col("source_rank") + 0.5) / F.col("in_source")).drop("in_source", "of_source", "source_rank")
    rows = ranked(rows, [], ["share", "shuffle_place", "doc_id"], F.col("share"), "position")
    total = docs.count()
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    rows = rows.withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
    if order is None:
        rows = rows.withColumn("slot", F.col("position") - start)
    else:
        rows = rows.withColumn("place", F.col("row")[order])
        rows = ranked(rows, ["shard"], ["place"], F.col("place") / max(total, 1), "slot")
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot")
