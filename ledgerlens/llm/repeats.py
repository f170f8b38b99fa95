"""Remove long byte strings that occur earlier, found by prefix-free parsing.

A rolling hash over each text triggers phrase ends at places that depend on
nearby bytes only, so equal strings are cut alike. Each phrase comes with the
bytes that follow it, and the dictionary holds every distinct one once, with
its earliest place. Strings that start in a phrase seen earlier are repeats.
Where different phrases share a trigger, their strings of ``LENGTH`` bytes are
looked up among the hashes of earlier ones. No suffix array is built: whether
that many bytes occur earlier doesn't depend on the order of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mix, powers, slices, text_bytes
from ledgerlens.llm.shared import join_checked
from ledgerlens.plans.workspace import stored

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Bytes that a trigger looks at.
TRIGGER = 24
#: Different phrases of one trigger that one task compares; the strings of more are dealt out to several.
TOGETHER = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = mix(np.arange(301, 557, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


@lru_cache(maxsize=2)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, size), powers(_INVERSE, size)


class _Rolling:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        ahead, self.back = _tables(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * ahead[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash at every start, for stretches of one size."""
        count = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:count]) * self.back[:count])


def _least_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """Where the least of ``size`` values from each start on is; the first if tied."""
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _phrases(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Cut the starts of all ``LENGTH``-byte strings into phrases that share a trigger.

    Each phrase has the number of its text, its first start and number of
    starts, and the hashes of its trigger and of all bytes its strings cover.
    """
    rolling = _Rolling(data)
    triggers = rolling.windows(TRIGGER)
    if len(data) < LENGTH:
        return dict.fromkeys(("text", "first", "size", "trigger", "phrase"), np.zeros(0, dtype=np.int64))
    owner = _least_ahead(triggers, LENGTH - TRIGGER + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(owner)]
    whole = np.arange(len(owner)) + LENGTH <= bounds[1:][text]
    starts = np.flatnonzero(whole)
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (owner[starts[1:]] != owner[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])
    heads = np.flatnonzero(opens)
    size = np.diff(np.append(heads, len(starts)))
    first = starts[heads]
    return {
        "text": text[first],
        "first": first - bounds[text[first]],
        "size": size,
        "trigger": triggers[owner[first]].view(np.int64),
        "phrase": rolling.of(first, first + size + (LENGTH - 1)).view(np.int64),
    }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for a, b in slices(bounds):
            found = _phrases(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            ids = batch.column("place").take(pa.array(found.pop("text") + a))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["place", *found])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each listed phrase cover."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        rows = []
        for i, phrases in enumerate(batch.column("phrases").to_pylist()):
            text = data[bounds[i] : bounds[i + 1]]
            for p in phrases:
                if (end := p["first"] + p["size"] + LENGTH - 1) <= len(text):
                    rows.append((i, p["trigger"], p["parts"], p["first"], text[p["first"] : end].tobytes()))
        row, trigger, parts, first, content = zip(*rows, strict=True) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(pa.array(row, pa.int64())), pa.array(trigger, pa.int64()), pa.array(parts, pa.int32()), pa.array(first, pa.int64()), pa.array(content, pa.binary())],
            ["place", "trigger", "parts", "first", "content"],
        )


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that occur in an earlier phrase, for rows in the order of trigger and place.

    Equal strings have the same trigger, so only the strings of the trigger at hand are remembered.
    """
    last, seen = None, np.zeros(0, dtype=np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = text_bytes(batch.column("content"))
        sizes = np.diff(bounds) - (LENGTH - 1)
        row = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes = np.concatenate(
            [_Rolling(data[bounds[a] : bounds[b]]).of(at := (bounds[row] + offset)[(row >= a) & (row < b)] - bounds[a], at + LENGTH) for a, b in slices(bounds)]
        )
        part, parts = (batch.column(c).to_numpy() for c in ("part", "parts"))
        mine = np.flatnonzero(codes % parts[row].astype(np.uint64) == part[row].astype(np.uint64))
        row, offset, codes = row[mine], offset[mine], codes[mine]
        keys = [(t, p) for t, p in zip(batch.column("trigger").to_pylist()[:: max(batch.num_rows - 1, 1)], part[:: max(batch.num_rows - 1, 1)].tolist(), strict=True)]
        if keys[0] != last:
            seen = seen[:0]
        first = np.zeros(len(codes) + len(seen), dtype=bool)
        both = np.concatenate((seen, codes))
        first[np.unique(both, return_index=True)[1]] = True
        again = np.flatnonzero(~first[len(seen) :])
        trigger = batch.column("trigger").to_numpy()
        tail = (trigger[row] == trigger[-1]) & (part[row] == part[-1])
        seen = np.unique(np.concatenate((seen, codes[tail])) if keys[-1] == keys[0] == last else codes[tail])
        last = keys[-1]
        opens = np.ones(len(again), dtype=bool)
        opens[1:] = (row[again[1:]] != row[again[:-1]]) | (offset[again[1:]] != offset[again[:-1]] + 1)
        heads = np.flatnonzero(opens)
        at = again[heads]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(pa.array(row[at])), pa.array(batch.column("first").to_numpy()[row[at]] + offset[at]), pa.array(np.diff(np.append(heads, len(again))))],
            ["place", "first", "size"],
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        kept, counts = [], []
        for i, repeats in enumerate(batch.column("repeats")):
            text = data[bounds[i] : bounds[i + 1]]
            if repeats.is_valid:
                steps = np.zeros(len(text) + 1, dtype=np.int64)
                first, size = np.array(repeats.values.field("first")), np.array(repeats.values.field("size"))
                np.add.at(steps, np.minimum(first, len(text)), 1)
                np.add.at(steps, np.minimum(first + size + (LENGTH - 1), len(text)), -1)
                gone = np.cumsum(steps)[:-1] > 0
                kept.append(text[~gone].tobytes())
                counts.append((len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())))
            else:
                kept.append(text.tobytes())
                counts.append((len(text), 0, 0))
        columns = np.array(counts, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), *map(pa.array, columns)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
        )


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts earlier.

    Texts are judged as UTF-8 bytes, as they are in the input; strings never
    cross texts. Earlier means a smaller doc_id, or further left in the same
    text. Returns one row per row of ``docs``: ``doc_id``, ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (unbroken
    removed stretches). A null text counts as empty. Rows that
    share a doc_id are versions of one text, and what repeats in one of them is
    removed from all. Null doc_ids are one text that comes first.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    phrases = texts.select("place", "text").mapInArrow(_parse, "place long, first long, size long, trigger long, phrase long")
    shared = stored(phrases.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"), "shared-triggers")
    found = stored(phrases.join(shared, "trigger"), "shared-phrases")

    here = F.struct("place", "first")
    dictionary = stored(found.groupBy("trigger", "phrase").agg(F.min(F.struct("place", "first", "size")).alias("origin"), F.count("*").alias("n")), "dictionary")
    again = dictionary.where("n > 1").select("trigger", "phrase", F.struct("origin.place", "origin.first").alias("earliest"))
    later = found.join(again, ["trigger", "phrase"]).where(here > F.col("earliest")).select("place", "first", "size")

    unlike = dictionary.groupBy("trigger").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    open_phrases = dictionary.select("trigger", "origin.*").join(unlike.select("trigger", "parts"), "trigger")
    listed = stored(open_phrases.groupBy("place").agg(F.collect_list(F.struct("trigger", "parts", "first", "size")).alias("phrases")), "open-phrases")
    contents = join_checked(texts.select("place", "text"), listed, ["place"], "inner").mapInArrow(
        _contents, "place long, trigger long, parts int, first long, content binary"
    )
    spread = contents.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    ordered = spread.repartition("trigger", "part").sortWithinPartitions("trigger", "part", "place", "first")
    repeats = stored(ordered.mapInArrow(_seen_before, "place long, first long, size long"), "repeats-in-open-phrases")

    removed = later.unionByName(repeats)
    removed = stored(removed.groupBy("place").agg(F.collect_list(F.struct("first", "size")).alias("repeats")), "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        join_checked(texts, removed, ["place"], "left").select("doc_id", "text", "repeats")
        .mapInArrow(_remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    )
