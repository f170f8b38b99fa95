"""Mixing sources to target weights with fair block scheduling.

Sources take turns in blocks of rows. A source's n-th block is released when
the source is due n blocks by its weight, and its deadline is when it is due
one more. Each turn goes to the released block with the earliest deadline. So
every source stays less than one block from its due at every point, as long as
all have rows left; then the others go on in the same proportions, and no row
is left out. A task writes the schedule turn by turn and holds only how far each
source has come, so blocks have the same size in small and large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import join_checked, ranked
from ledgerlens.llm.sharding import shuffle_place
from ledgerlens.plans.workspace import stored

BLOCK_ROWS = 32
TURNS_PER_BATCH = 10_000


def each_turn(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """All blocks in turn as (source, number of the block), earliest deadline first.

    Time runs in dues: each turn lasts one over the weight of the sources that have blocks left.
    """
    waiting = [(0.0, source) for source in sorted(blocks) if blocks[source]]
    ready: list[tuple[float, str]] = []
    given = dict.fromkeys(blocks, 0)
    left = sum(weights[source] for _, source in waiting)
    now = since = 0.0
    turns = 0
    while waiting or ready:
        # Counted from the last change of ``left``, so that rounding errors don't add up.
        turns += 1
        now = since + turns / left if left > 0 else since
        # A block may start within the turn in which it is released.
        while waiting and (waiting[0][0] < now * (1 - 1e-12) or not ready):
            _, source = heappop(waiting)
            heappush(ready, ((given[source] + 1) / weights[source], source))
        _, source = heappop(ready)
        yield source, given[source]
        given[source] += 1
        if given[source] < blocks[source]:
            heappush(waiting, (given[source] / weights[source], source))
        else:
            left -= weights[source]
            since, turns = now, 0


def block_turns(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int]]:
    """The turns of ``each_turn`` as a list."""
    return list(each_turn(blocks, weights))


def schedule(spark: SparkSession, rows: dict[str, int], weights: dict[str, float], block_rows: int) -> DataFrame:
    """The turn of every block and the position of its first row, by the row count of each source."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            turn = start = 0
            blocks = {source: -(-n // block_rows) for source, n in rows.items()}
            for some in batched(each_turn(blocks, weights), TURNS_PER_BATCH):
                made = []
                for source, block in some:
                    turn += 1
                    made.append((source, block, turn, start))
                    start += min(block_rows, rows[source] - block * block_rows)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=["stream", "block", "turn", "start"])

    return spark.range(1, numPartitions=1).mapInArrow(write, "stream string, block long, turn long, start long")


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """Weights that raise small sources: the row count of each source to a power below 1.

    Returns ``source`` and ``weight``. Rows without a source count as the source "".
    """
    return docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mixed_order(docs: DataFrame, weights: DataFrame | dict[str, float], block_rows: int = BLOCK_ROWS, seed: int = 5) -> DataFrame:
    """Put all rows in an order that follows the target weights.

    ``docs`` needs ``doc_id`` and ``source``; other columns are carried along,
    but the three results replace columns of their names. ``weights`` has one
    row (``source``, ``weight``) for each source, or is a dict. Rows of sources without a weight, null
    ones included, count as the source "", which weighs as much as the least
    of the others unless it is given a weight. Adds ``block`` (number of the
    row's block in its source), ``turn`` (when the block has its turn, from 1) and
    ``position`` (from 0, no gaps).
    """
    made = ("block", "turn", "position")
    if isinstance(weights, dict):
        weights = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
    weights = stored(weights.select(F.col("source").alias("stream"), F.col("weight").cast("double").alias("weight")), "weights")
    usable = F.coalesce((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.lit(False))
    given = weights.agg(F.count("*").alias("n"), F.countDistinct("stream").alias("names"), F.count_if(usable).alias("usable"), F.min("weight").alias("least"), F.sum("weight").alias("total")).first()
    if not given["n"] == given["names"] == given["usable"]:
        raise ValueError("each source needs one positive weight")
    blank = weights.where("stream = ''").first()
    other = blank["weight"] if blank else given["least"] or 1.0
    rows = docs.select("doc_id", F.col("source").alias("stream"), F.struct("*").alias("row"), shuffle_place(seed).alias("shuffle_place"))
    rows = join_checked(rows, weights, ["stream"], "left")
    rows = rows.withColumn("stream", F.when(F.col("weight").isNull(), "").otherwise(F.col("stream"))).fillna({"weight": other})
    sizes = {r["stream"]: (r["rows"], r["weight"]) for r in rows.groupBy("stream").agg(F.count("*").alias("rows"), F.first("weight").alias("weight")).collect()}
    rows = ranked(rows, ["stream"], ["shuffle_place", "doc_id"], F.col("shuffle_place"), "stream_rank")
    turns = schedule(docs.sparkSession, {s: n for s, (n, _) in sizes.items()}, {s: w for s, (_, w) in sizes.items()}, block_rows)
    turns = stored(turns, "turns")
    rows = join_checked(rows.withColumn("block", F.expr(f"stream_rank div {block_rows}")), turns, ["stream", "block"], "inner")
    rows = rows.withColumn("position", F.col("start") + F.col("stream_rank") % block_rows)
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in made], *made)
