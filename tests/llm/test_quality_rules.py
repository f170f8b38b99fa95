"""Quality verdicts: no document is lost, and small groups are judged against many texts.

All texts are made up for the test.
"""

import random

from ledgerlens.llm.outliers import quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def test_every_row_comes_back(spark):
    """An odd little group of a rare language, null keys and repeated rows."""
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(20, 200)), "en", "web") for i in range(600)]
    odd = [(700 + i, " ".join("#" * rng.randint(1, 90 * (i + 1)) for _ in range(11 + 500 * i)), "xx", "rare") for i in range(4)]
    rows += odd + [(None, None, None, None), (None, prose(rng), None, "web"), (5, "", "en", None)] + rows[:3]
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    assert all(r["kept"] is not None for r in got)
    alone = quality_verdicts(spark.createDataFrame(odd, SCHEMA)).collect()
    assert len(alone) == 4


def test_spam_of_a_small_source_is_rejected(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng), "en", "web") for i in range(600)]
    rows += [(600 + i, " ".join(w + "#$%&*|<>" * 3 for w in prose(rng, 40).split()), "en", "small") for i in range(6)]
    kept = {r["doc_id"] for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect() if r["kept"]}
    assert not kept & set(range(600, 606))
    assert len(kept) >= 590


def test_no_documents(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
