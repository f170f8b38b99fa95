"""Phrase collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm.collocations import chunk_dictionary, collocations

SCHEMA = "doc_id long, text string, lang string, source string, extra int"


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        seen = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                seen.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= min_count}
        scored = []
        for p, a in frequent.items():
            if len(p) < 2:
                continue
            longer = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(frequent[q] >= a for q in longer):
                continue
            score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((score, a, " ".join(p), seen[p[:k]], seen[p[k:]]))
        scored.sort(key=lambda s: (-s[0], -s[1], s[2].encode()))
        out += [(lang, i, p, a, left, r, totals[lang], s) for i, (s, a, p, left, r) in enumerate(scored[:top], 1)]
    return sorted(out)


def made_up_rows():
    """Invented texts: shared passages, one word repeated for long, odd white space, and empty texts."""
    rng = random.Random(5)
    words = ["sun", "Moon", "the", "of", "été", "x y", "日本", "a-b", "rain", "tea"]
    passage = " ".join(rng.choice(words) for _ in range(120))
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n"]) for _ in range(rng.randint(0, 90))), rng.choice(["en", "fr", None]), "s", 1) for i in range(60)]
    rows += [(100 + i, passage, "en", "s", 1) for i in range(7)]
    return rows + [(7, None, "en", None, 1), (8, "", "de", None, 1), (9, " .,; \n", "en", None, 1), (None, "na " * 3000, "en", None, None)]


@pytest.mark.parametrize("top", [15, 100000])
def test_same_as_a_plain_count(spark, top):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA), min_count=6, top=top).collect()
    expected = plain_collocations(rows, 6, top)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in got) == expected


def test_copies_share_their_chunks(spark):
    text = " ".join(random.Random(1).choices(["one", "two", "three", "four", "five"], k=4000))
    once = chunk_dictionary(spark.createDataFrame([(1, text, "en", "s", 1)], SCHEMA)).count()
    moved = [(i, "front " * i + text, "en", "s", 1) for i in range(5)]
    assert chunk_dictionary(spark.createDataFrame(moved, SCHEMA)).count() < once + 12


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
