"""Helpers that several text operators share: joins with a checked broadcast, connected groups and ranks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import stored

BROADCAST_BYTES = 48_000_000
STRIPS = 4096


def join_checked(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join with a written table, broadcast only if it measures at most ``BROADCAST_BYTES``.

    ``right`` must be a table read from files, since it is measured first. A
    larger one takes Spark's ordinary shuffled join. This spares a shuffle of
    whole texts whenever the other side is small.
    """
    size = right.agg(F.coalesce(F.sum(16 + F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()[0]
    return left.join(F.broadcast(right) if size <= BROADCAST_BYTES else right, on, how)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has the columns ``a`` and ``b``. The result has one row
    (``id``, ``group_id``) for each id; ids without links have none. Each pass
    ties neighbours to their smallest common neighbour (large and small
    stars), so long chains take a logarithmic number of passes. Neighbours
    are never gathered into a list, and every pass is written, so a lost
    executor repeats one pass at most.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group_id")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        edges = stored(tied.select("e.*").where("a <> b").distinct(), "links")


def ranked(rows: DataFrame, within: list[str], order: list[str], spread: Column, name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order, without one task per group.

    ``spread`` is a number from 0 to 1 that never falls along the order. It
    cuts each group into ``STRIPS`` strips, which are ranked apart and shifted
    by the counts of the strips before them. Nulls in ``within`` are a group.
    """
    cut = rows.withColumn("strip", F.least(F.floor(spread * STRIPS), F.lit(STRIPS - 1)).cast("int"))
    sizes = cut.groupBy(*within, "strip").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*within).orderBy("strip")) - F.col("size")
    shifts = sizes.select(*[F.col(c).alias(f"{c}_group") for c in within], F.col("strip").alias("strip_number"), before.alias("shift"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{c}_group")) for c in within], F.col("strip") == F.col("strip_number"))
    place = F.row_number().over(Window.partitionBy(*within, "strip").orderBy(*order)) - 1
    return cut.withColumn(name, place.cast("long")).join(shifts, same).withColumn(name, F.col(name) + F.col("shift")).drop(*shifts.columns, "strip")
