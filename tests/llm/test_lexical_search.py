"""Ranked search against a plain scan of every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import ranked_matches

DOCS = "doc_id long, text string, item_id int"
ITEMS = "item_id long, text string, doc_id string"


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_matches(docs, items, top):
    counted = [(d, Counter(terms(t))) for d, t, _ in docs]
    texts, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text, _ in items:
        scored = []
        for doc, c in counted:
            m = 50 + (50 * c.total() * texts) // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                for t in set(terms(text))
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, i, doc, -score) for i, (score, _, doc) in enumerate(scored[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("per_reading", [2_000_000, 600])
def test_same_as_a_plain_scan(spark, monkeypatch, per_reading):
    """Invented words of very different frequency; ties, repeated rows, null texts and ids."""
    monkeypatch.setattr(lexical_search, "WORDS_PER_READING", per_reading)
    monkeypatch.setattr(lexical_search, "OWNERS", (0.02, 0.2, 1.0))
    rng = random.Random(8)
    words = ["the", "Of", "été", "日本", "a1"] + [f"w{i}" for i in range(80)]
    share = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return "".join(w + rng.choice([" ", ", ", "-", "\n"]) for w in rng.choices(words, share, k=n))

    docs = [(i, text(rng.choice([0, 1, 5, 30, 400])), 1) for i in range(400)]
    docs += docs[:30] + [(None, "w1 w2", 1), (900, None, 1), (901, "", 1), (902, "?! ", 1)]
    items = [(i, text(rng.randint(1, 12)), "x") for i in range(150)] + [(3, "w1 w2", "x"), (500, None, "x"), (None, "absent W2", "x")]
    got = ranked_matches(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), top=12)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_matches(docs, items, 12)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1)], DOCS), spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert ranked_matches(docs.limit(0), items).collect() == []
    assert ranked_matches(docs, items.limit(0)).collect() == []
