"""Quality rules: statistics of each text and robust outliers among them.

Texts are judged against their peers. For each language and source, a
minimum-covariance-determinant estimate gives the centre and spread of the
bulk of the statistic vectors, unmoved by junk, and texts far from it by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import Words, lines_of, slices, text_bytes, windows_of, words_of
from ledgerlens.llm.shared import join_checked
from ledgerlens.plans.workspace import stored

WINDOW = 5
SYMBOLS = "#*$%&|<>"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]

#: Least spread of each feature: below it, differences are no sign of junk.
SPREAD = {"length": 0.5, "word_length": 0.5, "symbols": 0.08, "dup_lines": 0.12, "repeats": 0.12, "upper": 0.08}
FEATURES = list(SPREAD)
#: The median of a chi-square variable with six degrees of freedom.
MEDIAN = 5.348
#: Share of a group that the estimate rests on, and the rows a group needs for its own estimate.
CORE = 0.75
LEAST_ROWS = 200
#: Squared distance beyond which a text is rejected.
CUTOFF = 150.0


def _repeats(words: Words, size: int) -> Iterator[int]:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    grams = windows_of(words.codes, size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        own = grams[first : max(first, last - size + 1)]
        order = np.argsort(own, kind="stable")
        ranked = own[order]
        twice = np.flatnonzero(ranked[1:] == ranked[:-1])
        if not len(twice):
            yield 0
            continue
        starts = order[np.union1d(twice, twice + 1)]
        steps = np.zeros(last - first + 1, dtype=np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + size, -1)
        yield int((np.cumsum(steps) > 0).sum())


def _measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATS`` for each text."""
    out = np.zeros((len(STATS), len(bounds) - 1), dtype=np.int64)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])

    words, lines = words_of(data, bounds), lines_of(data, bounds)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    spaces = np.isin(data, np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8))
    out[0] = np.diff(words.bounds)
    out[1] = per_text(~spaces & ((data & 0xC0) != 0x80))
    out[2] = per_text(np.isin(data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)))
    for i, (first, last) in enumerate(zip(lines.bounds[:-1].tolist(), lines.bounds[1:].tolist(), strict=True)):
        own = lines.codes[first:last][filled[first:last]]
        out[3, i] = len(own) - len(np.unique(own)) if len(own) > 1 else 0
    out[4] = list(_repeats(words, WINDOW))
    out[5] = per_text((data >= 65) & (data <= 90))
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """Exact counts of each whole text, one row per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Words are runs
    of characters other than ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in windows of five words found twice or more, and ``n_upper`` the letters
    A-Z. A null text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            parts = [_measure(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]) for a, b in slices(bounds)]
            found = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATS), 0), dtype=np.int64)
            kept = [batch.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], ["doc_id", "lang", "source", *STATS])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source"))
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(count, f"{kinds}, " + ", ".join(f"{s} long" for s in STATS))


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "upper": F.sqrt(F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance from the row's group centre."""
    apart = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    size = len(FEATURES)
    terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)]
    return sum(terms[1:], terms[0])


def _estimate(sums: DataFrame) -> DataFrame:
    """Centre, inverse covariance and determinant of each peer group from its sums."""
    size = len(FEATURES)
    floor = np.diag(np.square(list(SPREAD.values())))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                centre = np.array(row.first) / row.n
                square = np.zeros((size, size))
                square[np.triu_indices(size)] = np.array(row.second) / row.n
                square = square + np.triu(square, 1).T
                spread = square - np.outer(centre, centre) + floor
                rows.append((row.peers, centre.tolist(), np.linalg.inv(spread).ravel().tolist(), float(np.linalg.slogdet(spread)[1])))
            yield pd.DataFrame(rows, columns=["peers", "centre", "inverse", "log_det"])

    return sums.mapInPandas(solve, "peers string, centre array<double>, inverse array<double>, log_det double")


def _sums(vectors: DataFrame) -> DataFrame:
    pairs = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    return vectors.groupBy("peers").agg(F.count("*").alias("n"), F.array(*map(F.sum, FEATURES)).alias("first"), F.array(*pairs).alias("second"))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates, one row for each value of ``peers``.

    Starts from the rows near the medians, then keeps re-estimating from the
    ``CORE`` nearest rows. Each step can only shrink the determinant; it ends
    when no group's shrinks by over a tenth of a per cent. All rows take part, as sums per group.
    """
    near = [F.abs(F.col(f) - F.col("middle")[i]) / (F.col("width")[i] + s) for i, (f, s) in enumerate(SPREAD.items())]
    quartiles = vectors.groupBy("peers").agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES])
    middle = quartiles.select(
        "peers",
        F.array(*[F.col(f)[1] for f in FEATURES]).alias("middle"),
        F.array(*[F.col(f)[2] - F.col(f)[0] for f in FEATURES]).alias("width"),
    )
    started = join_checked(vectors, stored(middle, "middles"), ["peers"], "inner").withColumn("apart", F.greatest(*near))
    # Where the medians of the features lie far from every row, the nearer half of the rows begins.
    half = stored(started.groupBy("peers").agg(F.percentile_approx("apart", 0.5).alias("half")), "halves")
    first = join_checked(started, half, ["peers"], "inner").where(F.col("apart") <= F.greatest(F.lit(2.0), "half"))
    estimates = stored(_estimate(_sums(first)), "estimates")
    while True:
        placed = join_checked(vectors, estimates, ["peers"], "inner").withColumn("distance", _distance())
        core = stored(placed.groupBy("peers").agg(F.percentile_approx("distance", CORE).alias("reach")), "reach")
        after = stored(_estimate(_sums(join_checked(placed, core, ["peers"], "inner").where("distance <= reach"))), "estimates")
        shrunk = after.join(estimates.select("peers", F.col("log_det").alias("before")), "peers").where("before - log_det > 0.001")
        if shrunk.isEmpty():
            return estimates
        estimates = after


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every text by fixed rules and against the bulk of its peers.

    Returns the columns of ``text_statistics`` with ``base_failed`` (fewer than
    ten words, or over a fifth of the words in repeated windows), ``distance``
    (squared, scaled so that its median over the peers is a normal sample's)
    and ``kept``. Peers are the texts of the same language and source that pass
    the fixed rules. Where they are fewer than ``LEAST_ROWS``, all such texts of
    the language are the peers, and where those are too few, all such texts of
    the table. Null languages and sources are groups like others. One row comes
    back for each row of ``docs``, repeated rows and null ``doc_id`` included.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(text_statistics(docs).withColumn("base_failed", failed).withColumns(_features()), "text-statistics")
    sound = measured.where(~F.col("base_failed"))
    own = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    lang = F.concat(F.lit("language "), F.to_json(F.struct("lang")))
    sizes = sound.groupBy("lang", "source").agg(F.count("*").alias("n")).withColumn("n_lang", F.sum("n").over(Window.partitionBy("lang")))
    peers = F.when(F.col("n") >= LEAST_ROWS, own).when(F.col("n_lang") >= LEAST_ROWS, lang).otherwise("all")
    groups = stored(sizes.select(own.alias("own"), lang.alias("own_lang"), peers.alias("peers")), "peers")
    named = join_checked(sound.withColumn("own", own), groups.select("own", "peers"), ["own"], "inner")
    vectors = stored(named.withColumn("own_lang", lang), "statistic-vectors")
    # A text also stands in the wider groups that some small group is judged by.
    wider = stored(groups.select("peers").distinct().withColumnRenamed("peers", "wanted"), "wanted-groups")
    members = vectors.select(F.explode(F.array("own", "own_lang", F.lit("all"))).alias("wanted"), *FEATURES)
    members = stored(join_checked(members, wider, ["wanted"], "inner").withColumnRenamed("wanted", "peers"), "peer-vectors")
    estimates = robust_estimates(members)
    spread = join_checked(members, estimates, ["peers"], "inner").withColumn("distance", _distance())
    scale = stored(spread.groupBy("peers").agg(F.percentile_approx("distance", 0.5).alias("median")), "scales")
    placed = join_checked(vectors, estimates, ["peers"], "inner").withColumn("distance", _distance())
    judged = join_checked(placed, scale, ["peers"], "inner").withColumn("distance", F.col("distance") * MEDIAN / F.greatest("median", F.lit(MEDIAN / 4)))
    rest = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", "lang", "source", *STATS, "base_failed", "distance"]
    return judged.select(columns).unionByName(rest.select(columns)).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF))
