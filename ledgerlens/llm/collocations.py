"""Phrases whose words occur together more often than chance, per language.

Texts are parsed into chunks that begin and end where the words themselves
say so: a chunk starts at every run of four words whose hash is a multiple of
``TRIGGER``, and reaches over the four words that start the next one. Equal
passages therefore give equal chunks wherever they stand, and each distinct
chunk is read once, weighted by how often it occurs. A phrase belongs to the
chunk that owns its first word, so the overlaps count once.

Hashes of the phrases are counted first, length by length. A phrase can only
reach the least count if the two phrases one word shorter inside it do, so the
others are left out before any shuffle. The hashes that reach it mark a bitmap
of fixed size, and the phrases it lists are then counted as they are spelled.
Equal hashes may let a rare phrase through, which that count drops, but never
stop a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import LOWER_CODE, Words, gathered, mix, runs_of, slices, text_bytes, windows_of
from ledgerlens.plans.workspace import stored

OVERLAP = 4
TRIGGER = np.uint64(32)
LONGEST = OVERLAP + 1
FILTER_BITS = 26

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[list(b" \t")] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?\n\x0b\x0c\r")] = True


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each text into chunks: lower-case words parted by a space, or by a line feed where a piece ends."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for first, last in slices(bounds):
            part = data[bounds[first] : bounds[last]]
            edges = bounds[first : last + 1] - bounds[first]
            words = runs_of(part, edges, ~(_GAP | _STOP)[part], LOWER_CODE)
            count = len(words.codes)
            if not count:
                continue
            stops = np.concatenate(([0], np.cumsum(_STOP[part])))
            ends_piece = np.ones(count, dtype=bool)
            ends_piece[:-1] = stops[words.starts[1:]] > stops[words.ends[:-1]]
            # All words, each followed by the one byte that parts it from the next.
            sizes = words.ends - words.starts + 1
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            joined = np.empty(offsets[-1], dtype=np.uint8)
            inside = np.ones(offsets[-1], dtype=bool)
            inside[offsets[1:] - 1] = False
            joined[inside] = _LOWER[part[~(_GAP | _STOP)[part]]]
            joined[offsets[1:] - 1] = np.where(ends_piece, 0x0A, 0x20)

            opens = np.zeros(count + 1, dtype=bool)
            opens[: max(count - OVERLAP + 1, 0)] = windows_of(words.codes, OVERLAP) % TRIGGER == 0
            opens[words.bounds] = True
            starts = np.flatnonzero(opens)
            text = np.searchsorted(words.bounds, starts[:-1], side="right") - 1
            reach = np.minimum(starts[1:] + OVERLAP, words.bounds[text + 1])
            yield pa.record_batch(
                {
                    "lang": batch.column("lang").take(pa.array(text + first)),
                    "own": pa.array(np.diff(starts)),
                    "chunk": gathered(joined, offsets[starts[:-1]], offsets[reach] - 1),
                }
            )


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts: ``lang``, ``own`` (words it counts for), ``chunk`` and ``times``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(_chunks, "lang string, own long, chunk string").groupBy("lang", "own", "chunk").agg(F.count("*").alias("times"))


def _language_codes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in coded.dictionary.to_pylist()]
    return np.array(codes, dtype=np.uint64)[coded.indices.to_numpy()]


@dataclass
class _Parsed:
    """The words of a batch of distinct chunks."""

    batch: pa.RecordBatch
    data: np.ndarray
    words: Words
    chunk: np.ndarray
    languages: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Parsed:
        data, bounds = text_bytes(batch.column("chunk"))
        words = runs_of(data, bounds, (data != 0x20) & (data != 0x0A))
        chunk = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        # Neighbouring words share a piece unless a line feed or the end of a chunk parts them.
        parted = np.ones(len(chunk), dtype=bool)
        parted[1:] = (data[words.ends[:-1]] == 0x0A) | (chunk[1:] != chunk[:-1])
        return cls(batch, data, words, chunk, _language_codes(batch.column("lang"))[chunk], np.cumsum(parted))

    def codes(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words and its language."""
        grams = windows_of(self.words.codes, size)
        return mix(grams ^ self.languages[: len(grams)])

    def fitting(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words starts at each word, in one piece and owned by its chunk."""
        count = max(len(self.chunk) - size + 1, 0)
        place = np.arange(count) - self.words.bounds[self.chunk[:count]]
        own = self.batch.column("own").to_numpy()[self.chunk[:count]]
        return (self.piece[size - 1 :][:count] == self.piece[:count]) & (place < own)

    def sums(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different codes, a place of each, and how often they occur."""
        order = np.argsort(codes, kind="stable")
        firsts = np.flatnonzero(np.concatenate(([True], np.diff(codes[order]) != 0)))
        times = np.add.reduceat(self.batch.column("times").to_numpy()[self.chunk[at[order]]], firsts)
        return codes[order[firsts]], at[order[firsts]], times


def _hashed(size: int, shorter: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the hashes of phrases of ``size`` words that may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = _Parsed.of(batch)
            fits = parsed.fitting(size)
            if shorter is not None and len(fits):
                known = _listed(shorter.value, parsed.codes(size - 1))
                fits &= known[:-1] & known[1:]
            at = np.flatnonzero(fits)
            if len(at):
                codes, _, times = parsed.sums(parsed.codes(size)[at], at)
                yield pa.record_batch({"code": pa.array(codes.view(np.int64)), "f": pa.array(times)})

    return run


def _spelled(longest: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases themselves whose hashes are listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = _Parsed.of(batch)
            for size in range(1, longest + 1):
                codes = parsed.codes(size)
                at = np.flatnonzero(parsed.fitting(size) & _listed(frequent.value, codes))
                if not len(at):
                    continue
                _, one, times = parsed.sums(codes[at], at)
                yield pa.record_batch(
                    {
                        "lang": batch.column("lang").take(pa.array(parsed.chunk[one])),
                        "phrase": gathered(parsed.data, parsed.words.starts[one], parsed.words.ends[one + size - 1]),
                        "size": pa.array(np.full(len(one), size, dtype=np.int32)),
                        "f": pa.array(times),
                    }
                )

    return run


def _listed(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each hash; at most 2**20 words reach the driver, however many hashes there are."""
    word = F.shiftright(F.col("code").bitwiseAND((1 << FILTER_BITS) - 1), 6)
    rows = hashes.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(chunks: DataFrame, min_count: int, longest: int = LONGEST) -> DataFrame:
    """Phrases of 1 to ``longest`` words that occur at least ``min_count`` times in their language.

    ``chunks`` is a written ``chunk_dictionary``. Columns: ``lang``, ``phrase``, ``size``, ``f``.
    """
    if not 1 <= longest <= LONGEST:
        raise ValueError(f"phrases have 1 to {LONGEST} words")
    context = chunks.sparkSession.sparkContext
    frequent, shorter = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64), None
    for size in range(1, longest + 1):
        hashes = chunks.mapInArrow(_hashed(size, shorter), "code long, f long").groupBy("code").agg(F.sum("f").alias("f"))
        level = _bitmap(hashes.where(F.col("f") >= min_count))
        frequent |= level
        shorter = context.broadcast(level)
    spelled = chunks.mapInArrow(_spelled(longest, context.broadcast(frequent)), "lang string, phrase string, size int, f long")
    return stored(spelled.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count), "phrases")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language that stick together most.

    Words are parted by spaces and tabs, and no phrase crosses ``.,;:!?`` or a
    line break; A-Z count as a-z. With ``n`` words in a language, a phrase seen
    ``a`` times, cut in two parts seen ``l`` and ``r`` times, scores
    ``1000 * a * n / (l * r)``, rounded down; its weakest cut counts, the
    first of equal ones. A phrase that always occurs inside one and the same
    longer phrase is left out. All counts are exact.

    Null texts are empty, a null ``lang`` is ``und``, repeated rows count as
    often as they stand there, and an empty table gives no rows. Columns:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    """
    chunks = stored(chunk_dictionary(docs), "chunks")
    found = frequent_phrases(chunks, min_count)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))

    words = F.split("phrase", " ")
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    )
    within = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("longer"))
    within = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = found.where("size > 1").join(within, ["lang", "phrase"], "left").where("longer is null or longer < f")

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    rests = found.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # Products may pass 64 bits, so they are whole decimals.
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
