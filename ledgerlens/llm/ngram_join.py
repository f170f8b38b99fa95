"""Near-duplicate groups: an exact Jaccard join on word n-grams with a count-vector tree.

Each document's distinct shingles are hashed into ``GROUPS`` groups, and the
counts per group make the document a point. The shingles that two documents
share are at most the sum of the smaller counts, so a pair, or a whole box of
points, whose sum is too small is passed over without comparing texts.

The upper levels of the tree are spread over the cluster: two documents that
reach the similarity share one of their rarest shingles, so each shingle among
someone's rarest holds one subtree. Rarity comes from counts over all
documents and only steers the work; the result is exact for any order.

Few groups keep the tree small but bound long texts loosely, so each pair that
the tree finds must also pass the same bound over ``FINE`` groups. Copies that
were each edited in their own way fall short of it, and don't come out as pairs.

Groups of many near copies don't cost all their pairs. Members are first
compared with the first member of their subtree; after that, only points of
different groups are still searched against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mix, shingle_sets, slices, text_bytes, windows_of, words_of
from ledgerlens.llm.shared import connected_groups, join_checked
from ledgerlens.plans.workspace import stored

GROUPS = 128
FINE = 1024
CELLS = 1 << 16
LEAF = 32
BLOCK = 2048


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    data, bounds = text_bytes(batch.column("text"))
    for first, last in slices(bounds):
        part = bounds[first : last + 1]
        yield from shingle_sets(words_of(data[part[0] : part[-1]], part - part[0], lower=True), size)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0] + [len(r) for r in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows) if rows else [], kind))


def _rarity(docs: DataFrame, size: int) -> np.ndarray:
    """How many word windows of all documents fall into each of ``CELLS`` cells.

    Windows that repeat in a text or span two neighbouring texts count too:
    any fixed order of the shingles gives the same groups.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for first, last in slices(bounds):
                part = bounds[first : last + 1]
                words = words_of(data[part[0] : part[-1]], part - part[0], lower=True)
                total += np.bincount(_cell(windows_of(words.codes, size)), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(CELLS, dtype=np.int64)
    rarity[found["cell"].to_numpy()] = found["n"].to_numpy()
    return rarity


def _points(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: set size, set digest, counts per group and rarest shingles."""
    rarity = _rarity(docs, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, counts, fine, rarest = [], [], [], [], []
            for own in _sets(batch, size):
                n = len(own)
                sizes.append(n)
                digests.append(f"{int(own.sum()):x}-{int(mix(own).sum()):x}" if n else None)
                counts.append(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32))
                cells = np.bincount((own % np.uint64(FINE)).astype(np.int64), minlength=FINE)
                # A text too long for single bytes has no fine counts and passes that bound.
                fine.append(cells.astype(np.uint8).tobytes() if cells.max() < 256 else None)
                reach = n - (percent * n + 99) // 100 + 1 if n else 0
                rarest.append(own[np.argsort(rarity[_cell(own)], kind="stable")[:reach]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), _lists(counts, pa.int32()), pa.array(fine, pa.binary()), _lists(rarest, pa.int64())],
                ["doc_id", "n_shingles", "digest", "counts", "fine", "rarest"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest string, counts array<int>, fine binary, rarest array<long>"
    return stored(docs.select("doc_id", "text").mapInArrow(describe, schema), "points")


def _overlap_needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return -(-percent * (a + b) // (100 + percent))


def search(counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points (first < second) whose bound allows the similarity.

    Points are packed into leaves in the given order, and a leaf's upper
    corner bounds the overlap with each of its points, so most leaves are
    passed over whole.
    """
    n = len(sizes)
    if n <= LEAF:
        a, b = np.triu_indices(n, 1)
    else:
        heads = np.arange(0, n, LEAF)
        corner, least = np.maximum.reduceat(counts, heads), np.minimum.reduceat(sizes, heads)
        a, b = [], []
        for i in range(n - 1):
            leaves = np.arange(i // LEAF, len(heads))
            bound = np.minimum(corner[leaves], counts[i]).sum(axis=1)
            for leaf in leaves[bound >= _overlap_needed(sizes[i], least[leaves], percent)]:
                near = np.arange(max(i + 1, leaf * LEAF), min(n, (leaf + 1) * LEAF))
                near = near[np.minimum(counts[near], counts[i]).sum(axis=1) >= _overlap_needed(sizes[i], sizes[near], percent)]
                a.append(np.full(len(near), i))
                b.append(near)
        return np.concatenate(a) if a else heads[:0], np.concatenate(b) if b else heads[:0]
    keep = np.minimum(counts[a], counts[b]).sum(axis=1) >= _overlap_needed(sizes[a], sizes[b], percent)
    return a[keep], b[keep]


def _fine_enough(fine: np.ndarray, known: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs the fine counts still allow."""
    keep = np.ones(len(a), dtype=bool)
    for at in range(0, len(a), 4096):
        x, y = a[at : at + 4096], b[at : at + 4096]
        shared = np.minimum(fine[x], fine[y]).sum(axis=1, dtype=np.int64)
        keep[at : at + 4096] = (shared >= _overlap_needed(sizes[x], sizes[y], percent)) | ~known[x] | ~known[y]
    return keep


def _search_subtrees(percent: int):
    """Search each run of rows with the same subtree and block pair."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
        block, other = rows["block"].to_numpy(), rows["low"].to_numpy() != rows["high"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        counts = rows["counts"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
        known = rows["fine"].is_valid().to_numpy(zero_copy_only=False)
        fine = np.frombuffer(b"".join(rows["fine"].fill_null(bytes(FINE)).to_pylist()), dtype=np.uint8).reshape(-1, FINE)
        key = np.stack([rows[c].to_numpy() for c in ("shingle", "low", "high")])
        edges = np.concatenate(([0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [len(ids)]))
        found = []
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            a, b = search(counts[lo:hi], sizes[lo:hi], percent)
            a, b = a + lo, b + lo
            keep = (part[a] != part[b]) & (~other[a] | (block[a] != block[b]))
            a, b = a[keep], b[keep]
            near = _fine_enough(fine, known, sizes, a, b, percent)
            found.append(np.stack([ids[a[near]], ids[b[near]]]))
        both = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in ("shingle", "low", "high")]
            key = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("shingle", "low", "high")]
            cut = int(np.argmax((key[0] == last[0]) & (key[1] == last[1]) & (key[2] == last[2])))
            if held and (cut or [held[-1].column(c)[-1].as_py() for c in ("shingle", "low", "high")] != last):
                yield pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield pairs(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield pairs(pa.Table.from_batches(held))

    return run


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets really reach the similarity.

    A quarter of both sets, those with the lowest hashes, is compared first. If
    the pair falls short even with all other shingles in common, it is done
    with, which spares most pairs of long texts the shuffle of whole sets.
    """
    quarter = np.uint64(1 << 62)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(_sets(batch, size))
            low = [s[: np.searchsorted(s, quarter)] for s in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, own), pa.int64()), *(_lists([s.view(np.int64) for s in sets], pa.int64()) for sets in (low, own))],
                ["id", "n", "low", "own"],
            )

    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = join_checked(docs.select("doc_id", "text"), wanted, ["doc_id"], "left_semi")
    sets = stored(texts.mapInArrow(shingles, f"id {docs.schema['doc_id'].dataType.simpleString()}, n long, low array<long>, own array<long>"), "shingle-sets")

    def reaching(pairs: DataFrame, part: str) -> DataFrame:
        sides = [sets.select(F.col("id").alias(k), F.col("n").alias(f"{k}_n"), F.col(part).alias(f"{k}_set")) for k in ("a", "b")]
        unseen = F.least(F.col("a_n") - F.size("a_set"), F.col("b_n") - F.size("b_set"))
        most = F.size(F.array_intersect("a_set", "b_set")) + unseen
        return pairs.join(sides[0], "a").join(sides[1], "b").where(most * (100 + percent) >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b").distinct()

    return reaching(stored(reaching(pairs, "low"), "close-pairs"), "own")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    ``docs`` needs the columns ``doc_id`` (a whole number) and ``text``; others
    are ignored. Two documents link when their sets of ``size``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of ``percent`` per cent or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links. A text with fewer
    than ``size`` words is one shingle. A null or empty text has none and links
    with nothing. Rows that repeat a doc_id count as one document that links
    wherever one of its texts does. A null doc_id gets the group of its text if
    another document has the same shingles, else null.
    """
    docs = docs.select("doc_id", "text")
    points = _points(docs, size, percent)
    same = points.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    same = stored(same, "classes")
    texts = (
        points.join(same.where("class_id is not null").select(F.col("class_id").alias("doc_id"), "digest", "n_shingles"), ["doc_id", "digest", "n_shingles"], "left_semi")
        .select(F.col("doc_id").alias("id"), "n_shingles", "counts", "fine", "rarest")
    )
    rows = texts.select("id", F.explode("rarest").alias("shingle"))
    code = F.xxhash64("id")
    subtrees = (
        rows.groupBy("shingle")
        .agg(F.min("id").alias("head"), F.count("*").alias("members"), F.bit_xor(code).alias("who"), F.sum(F.shiftright(code, 24)).alias("total"))
        .where("members > 1")
        .groupBy("head", "members", "who", "total")
        .agg(F.min("shingle").alias("shingle"))
        .drop("who", "total")
    )
    members = stored(rows.join(stored(subtrees, "subtrees"), "shingle"), "members")
    points_of = stored(texts.drop("rarest").join(members.select("id").distinct(), "id", "left_semi"), "member-points")

    bound = F.aggregate(F.zip_with("counts", "head_counts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    to_head = (
        members.where("id <> head").select(F.col("id"), "head").distinct()
        .join(points_of.drop("fine"), "id")
        .join(points_of.select(F.col("id").alias("head"), F.col("n_shingles").alias("head_n"), F.col("counts").alias("head_counts")), "head")
        .where(bound * (100 + percent) >= percent * (F.col("n_shingles") + F.col("head_n")))
        .select(F.col("id").alias("a"), F.col("head").alias("b"))
    )
    links = stored(_verified(docs, stored(to_head, "head-pairs"), size, percent), "head-links")
    part = connected_groups(links)

    labelled = members.join(part, "id", "left").withColumn("part", F.coalesce("group_id", "id")).drop("group_id")
    open_subtrees = labelled.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("shingle")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    spread = (
        labelled.join(open_subtrees, "shingle", "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("part"), blocks).cast("int"))
        .withColumn("mate", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("shingle", F.least("block", "mate").alias("low"), F.greatest("block", "mate").alias("high"), "block", "part", "id")
        .join(points_of, "id")
    )
    ordered = spread.repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high", "part", "id")
    rest = stored(ordered.mapInArrow(_search_subtrees(percent), "a long, b long").distinct(), "tree-pairs")
    links = links.unionByName(_verified(docs, rest, size, percent))
    groups = connected_groups(links.unionByName(_same_id(same, points)))
    labels = stored(
        same.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("digest", "n_shingles", F.coalesce("group_id", "class_id").alias("group_id")),
        "labels",
    )
    return (
        points.select("doc_id", "n_shingles", "digest")
        .join(labels, ["digest", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))
    )


def _same_id(same: DataFrame, points: DataFrame) -> DataFrame:
    """Links between the classes of a doc_id that occurs with several texts."""
    repeated = points.where("doc_id is not null and n_shingles > 0").groupBy("doc_id").agg(F.min("digest").alias("x"), F.max("digest").alias("y")).where("x <> y").select("doc_id")
    return (
        points.select("doc_id", "digest", "n_shingles").join(repeated, "doc_id", "left_semi")
        .join(same, ["digest", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    )
