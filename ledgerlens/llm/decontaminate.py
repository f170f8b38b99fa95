"""Benchmark decontamination by latent semantic retrieval.

Documents are read as overlapping passages with TF-IDF weights over the words
of the benchmark items. A randomised singular value decomposition gives a
small latent space in which rewordings stay close; every passage is compared
with every item there by cosine. Candidates are then checked word by word: the
longest common subsequence must hold most of the item, its ending (where a
question's answer stands) included. Items of any length and script are also
looked up letter by letter, so that none that stands in a text is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import LETTERS, LOWER_CODE, Words, runs_of, slices, text_bytes

#: Words in a passage, and from one passage's start to the next.
PASSAGE, STEP = 64, 32
#: Size of the latent space.
DIMENSIONS = 128
#: Least weight of a word, however many passages hold it.
LEAST_WEIGHT = 0.1
#: Items searched in one pass over the documents.
ITEM_BLOCK = 2_000
LEAST_COSINE = 0.3
#: Shares of an item's words, and of its last quarter, that must occur in order.
LEAST_COMMON, LEAST_ENDING = 0.65, 0.5
#: Words from which an item can be told from chance when it is reworded.
LEAST_WORDS = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Characters of scripts that put no space between words, and of Korean, which appends particles.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


def _texts(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words of slices of a text column, with the number of each slice's first text."""
    data, bounds = text_bytes(column)
    for a, b in slices(bounds):
        part = data[bounds[a] : bounds[b]]
        yield a, runs_of(part, bounds[a : b + 1] - bounds[a], LETTERS[part], LOWER_CODE)


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if here := places.get(word):
            hit = free & here
            free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def _one_word(before: str, after: str) -> bool:
    """Whether a word goes on from one character to the next."""
    return before.isalnum() and after.isalnum() and not _UNSPACED.match(before) and not _UNSPACED.match(after)


class _Verbatim:
    """Finds items that stand in a text with all their letters, whatever the case, spaces and ASCII signs.

    An item's first and last eight letters are compared as whole numbers at
    every place of the texts, and the rest where both agree.
    """

    def __init__(self, texts: list[str]) -> None:
        self.items: dict[int, dict[int, list[tuple[int, bytes]]]] = {}
        for i, text in enumerate(texts):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            letters = _LOWER[data[LETTERS[data]]].tobytes()
            if any(c.isalnum() for c in text):
                size = min(len(letters), 8)
                self.items.setdefault(size, {}).setdefault(int.from_bytes(letters[:size], "little"), []).append((i, letters))

    def found(self, column: pa.Array) -> Iterator[tuple[int, int]]:
        """Pairs of a text's number and an item's number."""
        data, bounds = text_bytes(column)
        for a, b in slices(bounds):
            part = data[bounds[a] : bounds[b]]
            at = np.flatnonzero(LETTERS[part])
            letters = _LOWER[part[at]].tobytes()
            edges = np.searchsorted(at, bounds[a : b + 1] - bounds[a])
            eights = np.ndarray(len(at), dtype="<u8", buffer=letters + bytes(8), strides=(1,))
            for size, items in self.items.items():
                keys = eights & np.uint64((1 << 8 * size) - 1)
                wanted = np.array(sorted(items), dtype=np.uint64)
                maybe = np.zeros(1 << 16, dtype=bool)
                maybe[_short(wanted)] = True
                places = np.flatnonzero(maybe[_short(keys)])
                places = places[np.isin(keys[places], wanted)]
                for key in np.unique(keys[places]).tolist():
                    here = places[keys[places] == key]
                    for item, whole in items[key]:
                        ends = here + len(whole)
                        inside = ends <= edges[np.searchsorted(edges, here, side="right")]
                        starts = here[inside]
                        last = np.uint64(int.from_bytes(whole[-size:], "little"))
                        for start in starts[keys[starts + len(whole) - size] == last].tolist():
                            end = start + len(whole)
                            text = int(np.searchsorted(edges, start, side="right")) - 1
                            if letters[start:end] == whole and self._stands_alone(part, bounds[a + text : a + text + 2] - bounds[a], int(at[start]), int(at[end - 1]) + 1):
                                yield a + text, item

    @staticmethod
    def _stands_alone(part: np.ndarray, text: np.ndarray, start: int, end: int) -> bool:
        """Whether no word begins before the place or goes on behind it."""
        before = part[max(start - 4, text[0]) : start].tobytes().decode(errors="ignore")[-1:]
        after = part[end : min(end + 4, text[1])].tobytes().decode(errors="ignore")[:1]
        own = part[start:end].tobytes().decode(errors="ignore")
        return not _one_word(before, own[:1]) and not _one_word(own[-1:], after)


def _short(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


class _Passages:
    """The passages of a slice as sparse rows over the benchmark's words.

    Neighbouring passages share half of their words, so products are summed
    once for each half.
    """

    def __init__(self, words: Words, terms: np.ndarray) -> None:
        lengths = np.diff(words.bounds)
        counts = np.where(lengths > 0, np.maximum(-(-(lengths - PASSAGE) // STEP), 0) + 1, 0)
        self.text = np.repeat(np.arange(len(lengths)), counts)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.start = words.bounds[:-1][self.text] + number * STEP
        self.end = np.minimum(self.start + PASSAGE, words.bounds[1:][self.text])
        self.last = np.append(self.text[1:] != self.text[:-1], True)[: len(self.text)]
        place = np.minimum(np.searchsorted(terms, words.codes), max(len(terms) - 1, 0))
        self.term_at = np.where(terms[place] == words.codes, place, len(terms)) if len(terms) else place
        self.n_terms = len(terms)

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Passage and term of every benchmark word, passage by passage."""
        known = np.flatnonzero(self.term_at < self.n_terms)
        first, last = np.searchsorted(known, self.start), np.searchsorted(known, self.end)
        size = last - first
        row = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        return row, self.term_at[known[at]]

    def _halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the first half of each passage begins and ends, then the second halves of the last ones."""
        starts = np.concatenate((self.start, self.start[self.last] + STEP))
        return starts, np.minimum(starts + STEP, np.concatenate((self.end, self.end[self.last])))

    def add_back(self, product: np.ndarray, total: np.ndarray) -> None:
        """Add each passage's row of ``product`` to the rows of its terms in ``total``."""
        starts, ends = self._halves()
        both = product.copy()
        both[1:][~self.last[:-1]] += product[:-1][~self.last[:-1]]
        both = np.concatenate((both, product[self.last]))
        filled = np.flatnonzero(starts < ends)
        filled = filled[np.argsort(starts[filled])]
        known = np.flatnonzero(self.term_at < self.n_terms)
        if len(known):
            known = known[np.argsort(self.term_at[known], kind="stable")]
            half = filled[np.searchsorted(starts[filled], known, side="right") - 1]
            term = self.term_at[known]
            heads = np.flatnonzero(np.concatenate(([True], np.diff(term) > 0)))
            total[term[heads]] += np.add.reduceat(both[half], heads, axis=0)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product of each passage with a matrix."""
        starts, ends = self._halves()
        matrix = np.concatenate((matrix, np.zeros((1, matrix.shape[1]), dtype=matrix.dtype)))
        halves = np.zeros((len(starts), matrix.shape[1]), dtype=matrix.dtype)
        for k in range(STEP):
            at = np.minimum(starts + k, len(self.term_at) - 1)
            halves += matrix[np.where(starts + k < ends, self.term_at[at], self.n_terms)]
        after = np.arange(1, len(self.text) + 1)
        after[self.last] = np.arange(len(self.text), len(starts))
        return halves[: len(self.text)] + halves[after]


def _rarity(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term over the passages of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, passages = np.zeros(len(terms) + 1, dtype=np.int64), 0
        for batch in batches:
            for _, words in _texts(batch.column("text")):
                found = _Passages(words, terms)
                row, term = found.cells()
                cells = np.unique(row * len(terms) + term)
                total[:-1] += np.bincount(cells % len(terms), minlength=len(terms))
                passages += len(found.text)
        total[-1] = passages
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 1)
    counts[table["term"].to_numpy()] = table["n"].to_numpy()
    return np.maximum(np.log((1 + counts[-1]) / (1 + counts[:-1])), LEAST_WEIGHT).astype(np.float32)


def _basis(docs: DataFrame, terms: np.ndarray, weights: np.ndarray, items: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the leading latent directions, terms by dimensions.

    Each task multiplies its passages with a random matrix and back; the sum
    spans the leading singular vectors. The items take part as passages.
    """
    size = min(DIMENSIONS, len(terms))
    probe = np.random.default_rng(7).standard_normal((len(terms), size)).astype(np.float32) * weights[:, None]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), size), dtype=np.float32)
        for batch in batches:
            for _, words in _texts(batch.column("text")):
                found = _Passages(words, terms)
                found.add_back(found.times(probe), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms))), pa.array(list(total), pa.list_(pa.float32()))], ["term", "sums"])

    sums = F.array(*[F.sum(F.get("sums", F.lit(i))).alias(str(i)) for i in range(size)])
    table = docs.select("text").mapInArrow(project, "term long, sums array<float>").groupBy("term").agg(sums.alias("sums")).toArrow()
    total = np.zeros((len(terms), size))
    if len(table):
        total[table["term"].to_numpy()] = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    total *= weights[:, None]
    own = items.T @ (items @ (probe / weights[:, None]))
    total = total / max(np.linalg.norm(total), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    return np.linalg.svd(total, full_matrices=False)[0].astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _search(docs: DataFrame, ids: list, texts: list[str]) -> DataFrame:
    """Matches of one block of items with all documents."""
    verbatim = _Verbatim(texts)
    long = [i for i, text in enumerate(texts) if len(text.split()) >= LEAST_WORDS]
    data, bounds = text_bytes(pa.array([texts[i] for i in long], pa.string()))
    words = runs_of(data, bounds, LETTERS[data], LOWER_CODE)
    own = [words.codes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    terms = np.unique(words.codes)
    if len(terms):
        weights = _rarity(docs, terms)
        items = np.zeros((len(own), len(terms)), dtype=np.float32)
        for i, codes in enumerate(own):
            found = np.isin(terms, np.array(codes, dtype=np.uint64))
            items[i, found] = [codes.count(int(term)) for term in terms[found]]
        items *= weights
        basis = _basis(docs, terms, weights, items)
        latent = _unit(items @ basis).T.copy()
        vocabularies, longest = [set(codes) for codes in own], max(map(len, own))
        place = basis * weights[:, None]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float | None]] = {}
            for shift, words in _texts(batch.column("text")) if len(terms) else ():
                found = _Passages(words, terms)
                near = _unit(found.times(place)) @ latent
                last, nearby = -1, set()
                for passage, item in zip(*(x.tolist() for x in np.nonzero(near >= LEAST_COSINE)), strict=True):
                    codes, text = own[item], found.text[passage]
                    if passage != last:
                        low = max(found.start[passage] - longest, words.bounds[text])
                        nearby = set(words.codes[low : min(found.end[passage] + longest, words.bounds[text + 1])].tolist())
                        last = passage
                    if len(vocabularies[item] - nearby) > (1 - LEAST_COMMON) * len(codes):
                        continue
                    reach = max(len(codes) - STEP, 0)
                    low = max(found.start[passage] - reach, words.bounds[text])
                    around = words.codes[low : min(found.end[passage] + reach, words.bounds[text + 1])].tolist()
                    common = common_length(codes, around) / len(codes)
                    ending = codes[-(-len(codes) * 3 // 4) :]
                    if common >= LEAST_COMMON and common_length(ending, around) >= LEAST_ENDING * len(ending):
                        key = (int(text) + shift, long[item])
                        best[key] = max(best.get(key, (0.0, 0.0)), (common, float(near[passage, item])))
            for key in verbatim.found(batch.column("text")):
                best[key] = (1.0, best.get(key, (1.0, None))[1])
            doc, item = (np.array([k[j] for k in best], dtype=np.int64) for j in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array([ids[i] for i in item], pa.int64()), *(pa.array([v[j] for v in best.values()], pa.float64()) for j in (0, 1))],
                ["doc_id", "item_id", "common", "cosine"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {kind}, item_id long, common double, cosine double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the documents that hold a benchmark item, word for word or reworded.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` (a whole
    number) and ``text``. Returns ``doc_id``, ``item_id``, ``common`` (the share
    of the item's words found in order) and ``cosine`` (null if only the
    letters led to the item), one row for each document row and item. Items
    under ``LEAST_WORDS`` words can't be told from chance when reworded, so
    they match word for word only; those without letters match nothing. Items
    are searched in blocks of ``ITEM_BLOCK``, each against all documents.
    """
    usable = benchmark.where("text is not null").dropDuplicates(["item_id", "text"]).orderBy("item_id", "text")
    result, last = None, 0
    count = usable.count()
    while last < count:
        rows = usable.offset(last).limit(ITEM_BLOCK).collect()
        found = _search(docs, [r["item_id"] for r in rows], [r["text"] for r in rows])
        result = found if result is None else result.unionByName(found)
        last += ITEM_BLOCK
    if result is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("common"), F.lit(0.0).alias("cosine")).where("false")
    return result
