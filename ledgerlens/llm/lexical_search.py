"""Ranked search for texts by the words they share with each item.

The words of all items are dealt to owners by how common they are, rare ones
first. Items travel in bundles, and with them, for each block of documents,
the scores so far: at every owner they meet the places where its words stand
(a cogroup), and whole numbers are added. The commonest words, which stand in
nearly every document, come last, where the best are chosen at once, so
scores of every document are never sent on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import LETTERS, LOWER_CODE, Words, runs_of, slices, text_bytes
from ledgerlens.plans.workspace import stored

#: An owner keeps the words that stand in up to this share of all documents.
OWNERS = (0.001, 0.03, 1.0)
ITEMS_PER_BUNDLE = 128
#: Words of items looked for in one reading of the documents; more take further readings.
WORDS_PER_READING = 2_000_000

_POSTINGS = "block long, word int, places array<int>, times array<int>, sizes array<int>"
_BLOCKS = "block long, ids array<long>, sizes array<int>"
_CARRIED = "bundle int, block long, item int, places array<int>, scores array<long>"
_BEST = "item int, doc_id long, score long"


def _terms(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z."""
    return runs_of(data, bounds, LETTERS[data], LOWER_CODE)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _terms(*text_bytes(batch.column("text")))
        own = [np.unique(words.codes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        bounds = np.concatenate(([0], np.cumsum([len(o) for o in own])))
        codes = np.concatenate([*own, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.record_batch({"item": batch.column("item"), "words": _lists(codes, bounds)})


def _index(known: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where the known words stand, block by block; ``word`` is null in the row that lists a block's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known = known.value
        first_block = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            data, bounds = text_bytes(batch.column("text"))
            rows = batch.num_rows
            sizes = np.zeros(rows, dtype=np.int32)
            keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, last in slices(bounds):
                found = _terms(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
                sizes[first:last] = np.diff(found.bounds)
                at = np.minimum(np.searchsorted(words_known, found.codes), len(words_known) - 1)
                hit = words_known[at] == found.codes
                place = np.repeat(np.arange(first, last), sizes[first:last])
                key, count = np.unique(at[hit] * rows + place[hit], return_counts=True)
                keys.append(key)
                times.append(count)
            order = np.argsort(np.concatenate(keys), kind="stable")
            word, place = np.divmod(np.concatenate(keys)[order], max(rows, 1))
            firsts = np.flatnonzero(np.concatenate(([True], np.diff(word) != 0))) if len(word) else np.zeros(0, np.int64)
            cuts = np.append(firsts, len(word))
            place = place.astype(np.int32)
            yield pa.record_batch(
                {
                    "block": pa.array(np.full(len(firsts) + 1, first_block + number)),
                    "word": pa.array([None, *word[firsts].tolist()], pa.int32()),
                    "places": _lists(place, np.append(0, cuts)),
                    "times": _lists(np.concatenate(times)[order].astype(np.int32), np.append(0, cuts)),
                    "sizes": _lists(np.concatenate([sizes, sizes[place]]), np.append(0, cuts + rows)),
                    "ids": pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.full(len(firsts) + 1, rows)).astype(np.int32)), batch.column("doc_id").cast(pa.int64())
                    ),
                }
            )

    return run


def _saturation(times: np.ndarray, sizes: np.ndarray, texts: int, words: int) -> np.ndarray:
    """How much a word counts that stands ``times`` times in a document of ``sizes`` words."""
    different, which = np.unique(sizes, return_inverse=True)
    # Python's whole numbers: the product may pass 64 bits in a large corpus.
    length = np.array([100 - 50 + (50 * int(n) * texts) // words for n in different], dtype=np.int64)[which]
    times = times.astype(np.int64)
    return (1_000_000_000 * times) // (1000 * times + 20 * length)


def _numbers(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _owner(texts: int, words: int, top: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add an owner's words to the scores of one bundle in one block; with ``top``, choose the best."""

    def run(carried: pa.Table, met: pa.Table) -> pa.Table:
        each = [(_numbers(carried["places"], i), _numbers(carried["scores"], i)) for i in range(carried.num_rows)]
        given = [(_numbers(met["items"], i), _numbers(met["places"], i), i) for i in range(met.num_rows)]
        width = 1 + max([int(p.max()) for p, _ in each] + [int(p.max()) for _, p, _ in given], default=-1)
        scores = np.zeros((ITEMS_PER_BUNDLE, width), dtype=np.int64)
        for item, (places, sums) in zip(carried["item"].to_pylist(), each, strict=True):
            scores[item % ITEMS_PER_BUNDLE, places] = sums
        for items, places, i in given:
            gain = met["weight"][i].as_py() * _saturation(_numbers(met["times"], i), _numbers(met["sizes"], i), texts, words)
            for item in items.tolist():
                scores[item % ITEMS_PER_BUNDLE, places] += gain
        side = carried if carried.num_rows else met
        bundle, block = side["bundle"][0].as_py(), side["block"][0].as_py()
        items = np.flatnonzero(scores.any(axis=1))
        places = [np.flatnonzero(scores[i]) for i in items]
        if top is not None:
            # Keep every document that ties with the last one; ids decide later.
            cut = [np.partition(scores[i, p], -top)[-top] if len(p) > top else 0 for i, p in zip(items, places, strict=True)]
            places = [p[scores[i, p] >= c] for i, p, c in zip(items, places, cut, strict=True)]
        sums = [scores[i, p] for i, p in zip(items, places, strict=True)]
        return pa.table(
            {
                "bundle": pa.array([bundle] * len(items), pa.int32()),
                "block": pa.array([block] * len(items), pa.int64()),
                "item": pa.array(items + bundle * ITEMS_PER_BUNDLE, pa.int32()),
                "places": pa.array([p.astype(np.int32) for p in places], pa.list_(pa.int32())),
                "scores": pa.array(sums, pa.list_(pa.int64())),
            }
        )

    return run


def _search(docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """The best documents for some items, whose different words fit in one reading."""
    spark = docs.sparkSession
    codes = items["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    sizes = np.diff(items["words"].combine_chunks().offsets.to_numpy())
    known, word = np.unique(codes, return_inverse=True)
    item = np.repeat(np.arange(items.num_rows), sizes)
    pairs = spark.createDataFrame(pa.table({"word": word.astype(np.int32), "item": item.astype(np.int32)}))
    bundled = pairs.groupBy("word", F.floor(F.col("item") / ITEMS_PER_BUNDLE).cast("int").alias("bundle")).agg(F.collect_list("item").alias("items"))

    index = stored(docs.select("doc_id", "text").mapInArrow(_index(spark.sparkContext.broadcast(known)), _POSTINGS + ", ids array<long>"), "word-places")
    blocks = index.where("word is null")
    texts, words = blocks.agg(
        F.coalesce(F.sum(F.expr("size(filter(sizes, n -> n > 0))")), F.lit(0)),
        F.coalesce(F.sum(F.expr("aggregate(sizes, 0L, (sum, n) -> sum + n)")), F.lit(0)),
    ).first()
    placed = index.where("word is not null").drop("ids")
    holders = placed.groupBy("word").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * texts + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(bundled.join(holders.withColumn("weight", weight).where("weight > 0"), "word"), "words")

    carried = spark.createDataFrame([], _CARRIED)
    low = 0.0
    for share in OWNERS:
        own = weighted.where((F.col("df") > low * texts) & (F.col("df") <= share * texts)).drop("df")
        low = share
        met = placed.join(F.broadcast(own), "word").drop("word")
        add = _owner(texts, words, top if share == OWNERS[-1] else None)
        carried = carried.groupBy("bundle", "block").cogroup(met.groupBy("bundle", "block")).applyInArrow(add, _CARRIED)
    best = carried.join(blocks.select("block", "ids"), "block")
    best = best.select("item", F.explode(F.arrays_zip(F.transform("places", lambda p: F.get("ids", p)).alias("doc_id"), F.col("scores").alias("score"))).alias("hit"))
    names = spark.createDataFrame(pa.table({"item": np.arange(items.num_rows, dtype=np.int32), "row": items["item"]}))
    return best.select("item", "hit.*").join(F.broadcast(names), "item").select(F.col("row").alias("item"), "doc_id", "score")


def ranked_matches(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of each item by the words they share.

    ``docs`` has a whole-number ``doc_id`` and ``text``, ``items`` has
    ``item_id`` and ``text``. A word weighs more the fewer documents hold it,
    counts less with each repeat, and less in long documents. Scores are whole
    numbers and the same however the work is spread.

    Every row is a document or an item of its own, repeated rows included.
    Null texts have no words and match nothing; documents without an id rank
    behind others of the same score. Columns: ``item_id``, ``rank`` from 1,
    ``doc_id``, ``score``.
    """
    spark = docs.sparkSession
    asked = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "items")
    words = stored(asked.mapInArrow(_item_words, "item long, words array<long>").where(F.size("words") > 0), "item-words")
    total = words.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    readings = -(-total // WORDS_PER_READING)
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for reading in range(readings):
        some = words.where(F.pmod(F.xxhash64("item"), F.lit(readings)) == reading).orderBy("item").toArrow()
        found = found.unionByName(_search(docs, some, top)) if some.num_rows else found
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
