"""Quality classifier by importance resampling.

Two bag-of-n-gram models over hashed words and word pairs describe the wanted
texts and the whole corpus. The ratio of the two probabilities of a text is
its importance weight, and a Gumbel top-k draw on the weights keeps the texts
that look like the wanted ones. Counts come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.llm.hashing import LETTERS, LOWER_CODE, SIGNS, runs_of, slices, text_bytes, windows_of
from ledgerlens.llm.shared import join_checked
from ledgerlens.plans.workspace import stored

CELLS = 1 << 20
#: The cell of words that stand three times in a row.
AGAIN = 0
#: Counts added to each cell of both models, so that rare n-grams weigh little.
PRIOR = 5.0
#: Occurrences from which the wanted share of an n-gram says something.
FREQUENT = 50
#: Log ratios up to this size count as none: a language may just be labelled more often than another.
UNEVEN = 1.2
#: N-grams added to a text's length, so that one bad word weighs less in a very short text.
SHORT = 30
#: Scale of the Gumbel noise next to the mean log weight of an n-gram.
TEMPERATURE = 0.001
#: Bins of each count that narrows down the k-th largest key.
BINS = 4001


def _grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The model cells of each text: every word, every two neighbouring words, every run of other signs, and one cell for each word said three times over."""
    data, bounds = text_bytes(batch.column("text"))
    for a, b in slices(bounds):
        part, edges = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        words, signs = runs_of(part, edges, LETTERS[part], LOWER_CODE), runs_of(part, edges, SIGNS[part])
        single, pairs, other = ((codes >> np.uint64(44)).astype(np.int64) for codes in (words.codes, windows_of(words.codes, 2), signs.codes))
        again = np.flatnonzero((words.codes[2:] == words.codes[1:-1]) & (words.codes[1:-1] == words.codes[:-2]))
        for i in range(b - a):
            first, last = words.bounds[i : i + 2].tolist()
            lo, hi = np.searchsorted(again, (first, max(first, last - 2)))
            yield np.concatenate((single[first:last], pairs[first : max(first, last - 1)], other[signs.bounds[i] : signs.bounds[i + 1]], np.full(hi - lo, AGAIN)))


def _models(marked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of the wanted texts and of all texts, ``CELLS`` numbers each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CELLS), dtype=np.int64)
        for batch in batches:
            held: tuple[list, list] = ([], [])
            for cells, good in zip(_grams(batch), batch.column("good").to_pylist(), strict=True):
                held[1].append(cells)
                if good:
                    held[0].append(cells)
            for k in (0, 1):
                if held[k]:
                    total[k] += np.bincount(np.concatenate(held[k]), minlength=CELLS)
        cells = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[0][cells]), pa.array(total[1][cells])], ["cell", "wanted", "every"])

    counted = marked.select("text", "good").mapInArrow(count, "cell int, wanted long, every long")
    table = counted.groupBy("cell").agg(F.sum("wanted").alias("wanted"), F.sum("every").alias("every")).toArrow()
    models = np.zeros((2, CELLS))
    for k, name in enumerate(("wanted", "every")):
        models[k][table["cell"].to_numpy()] = table[name].to_numpy()
    return models[0], models[1]


def _usual_share(wanted: np.ndarray, every: np.ndarray) -> float:
    """The share of the wanted texts in an ordinary n-gram: the median over all occurrences of frequent ones.

    Unlike the share of all n-grams, it isn't moved by how much junk there is.
    Rare n-grams have no share to speak of: one that occurs once has all or nothing.
    """
    if not every.any():
        return 0.0
    found = np.flatnonzero(every >= min(FREQUENT, every.max()))
    shares = wanted[found] / every[found]
    order = np.argsort(shares)
    total = np.cumsum(every[found][order])
    return float(shares[order][np.searchsorted(total, total[-1] / 2)])


def importance_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The log importance weight of every document.

    Returns ``doc_id``, ``text``, the whole row of ``docs`` as ``row``, ``good``
    (the label, or null) and ``log_weight``, a mean per n-gram. ``labels`` has ``doc_id`` and the boolean
    ``good``; of several labels of a document, false wins. A document's own
    words are left out of both models when it is weighed, so labelled and
    unlabelled texts are judged alike. A null text, or one without words, weighs 0.
    """
    labels = stored(labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good")), "labels")
    texts = docs.select("doc_id", "text", F.struct("*").alias("row"))
    marked = join_checked(texts, labels, ["doc_id"], "left").select("doc_id", "text", "row", "good")
    wanted, every = _models(marked)
    share = _usual_share(wanted, every)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = []
            for cells, good in zip(_grams(batch), batch.column("good").to_pylist(), strict=True):
                cell, own = np.unique(cells, return_counts=True)
                like = wanted[cell] - own * bool(good) + PRIOR
                usual = share * (every[cell] - own) + PRIOR
                ratio = np.log(like / usual)
                weights.append(float((own * ratio)[np.abs(ratio) > UNEVEN].sum()) / (len(cells) + SHORT))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64())], [*batch.schema.names, "log_weight"])

    return marked.mapInArrow(weigh, StructType([*marked.schema.fields, StructField("log_weight", DoubleType())]))


def _cut(weights: DataFrame) -> float | None:
    """The weight that best parts the good from the bad labels; None without both kinds.

    Labels are counted in steps of 0.001, so the range of the weights bounds the rows fetched.
    """
    step = F.round("log_weight", 3)
    rows = weights.where("good is not null").groupBy(step.alias("w")).agg(F.sum(F.col("good").cast("long")).alias("good"), F.count("*").alias("n"))
    found = rows.orderBy("w").toPandas()
    good, bad = found["good"].to_numpy(), (found["n"] - found["good"]).to_numpy()
    if not good.sum() or not bad.sum():
        return None
    lost = (np.cumsum(good) - good) / good.sum() + 1 - (np.cumsum(bad) - bad) / bad.sum()
    return float(found["w"][int(np.argmin(lost))]) - 0.0005


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, found by counting in ever narrower ranges."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while high > low:
        width = (high - low) / BINS
        within = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        bins = within.groupBy(F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def importance_sample(docs: DataFrame, labels: DataFrame, seed: int = 17) -> DataFrame:
    """Keep the documents that look like the good ones.

    A Gumbel top-k draw without replacement on the importance weights. k is
    the number of documents whose weight is above the cut that best parts the
    labels, so it grows with the input. Returns the kept rows: the columns of
    ``docs`` and ``log_weight``. Rows that tie at the last place are all kept;
    without good and bad labels every row is kept.
    """
    weighed = importance_weights(docs, labels)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    weighed = weighed.withColumn("key", F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform)))
    keys = stored(weighed.select("key", "log_weight", "good"), "weights")
    cut = _cut(keys)
    k = keys.where(F.col("log_weight") >= cut).count() if cut is not None else 0
    chosen = weighed.where(F.col("key") >= _kth_largest(keys, k)) if k else weighed
    return chosen.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "log_weight"], "log_weight")
