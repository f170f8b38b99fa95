"""Choosing, mixing and sharding documents. All rows are made up for the tests."""

import random
from collections import Counter

import pytest

from corpus_pipeline import cut_shards, mix_sources
from ledgerlens.llm.importance import _cut, importance_sample, importance_weights
from ledgerlens.llm.mixing import block_turns, mixed_order, tempered_weights
from ledgerlens.llm.sharding import interleaved_shards

ODD = "doc_id long, source string, shard int, position int"


@pytest.fixture(scope="module")
def sources(spark):
    names = ["big"] * 700 + ["mid"] * 200 + ["small"] * 60 + [None] * 30 + [""] * 7
    rows = [(i if i % 50 else None, name, 1, 2) for i, name in enumerate(names)]
    return spark.createDataFrame(rows + rows[:5], ODD)


def test_shards_hold_equal_counts_and_the_same_mixture(sources):
    rows = interleaved_shards(sources, shards=10).collect()
    assert len(rows) == sources.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r.shard, r.source) for r in rows)
    assert all(abs(mixture[s, "big"] - 70.5) <= 2 and abs(mixture[s, "small"] - 6) <= 2 for s in range(10))
    assert interleaved_shards(sources.where("false")).count() == 0


def test_every_source_stays_within_a_block_of_its_exact_weight(spark):
    rng = random.Random(1)
    for count in (1, 2, 7, 1200):
        weights = {str(i): rng.random() ** 3 + 0.001 for i in range(count)}
        total, blocks = sum(weights.values()), 12000
        rows = [(i, name) for name, w in weights.items() for i in range(int(blocks * w / total) + 3)]
        order = mixed_order(spark.createDataFrame(rows, "doc_id long, source string"), weights, block_rows=1)
        given = Counter()
        for r in sorted(order.select("position", "turn", "source").collect())[: blocks * 9 // 10]:
            given[r.source] += 1
            assert abs(given[r.source] - r.turn * weights[r.source] / total) < 1
            if count < 10:
                assert all(abs(given[n] - (r.position + 1) * w / total) < 1.5 for n, w in weights.items())
        late = blocks * 9 // 10
        assert all(abs(given[n] - late * w / total) < 1.5 for n, w in weights.items())


def test_large_and_many_small_sources_stay_less_than_a_block_from_their_weight():
    for small in (20, 50, 100, 333):
        weights = {"large": 1.0} | {f"small {i}": 1 / small for i in range(small)}
        turns = block_turns(dict.fromkeys(weights, 40 * small), weights)[: 20 * small]
        given = Counter()
        for at, (source, block) in enumerate(turns, 1):
            assert block == given[source]
            given[source] += 1
            assert all(abs(given[s] - at * w / 2) < 1 for s, w in weights.items())


def test_sources_that_last_longer_go_on_in_proportion():
    turns = block_turns({"a": 5, "b": 300, "c": 100}, {"a": 1.0, "b": 3.0, "c": 1.0})
    assert len(turns) == len(set(turns)) == 405
    rest = Counter(source for source, _ in turns[100:200])
    assert abs(rest["b"] - 75) <= 1


def test_blocks_have_the_same_size_in_large_tables(spark):
    docs = spark.range(60000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source")
    rows = mixed_order(docs, {"a": 1.0, "b": 1.0}, block_rows=1).selectExpr("count(*)", "count(distinct source, block)", "max(turn)", "max(position)")
    assert tuple(rows.first()) == (60000, 60000, 60000, 59999)


def test_weights_must_be_positive_and_unique(spark, sources):
    for weight in (0.0, -1.0):
        with pytest.raises(ValueError):
            mixed_order(sources, {"big": weight})


def test_mixed_order_follows_weights_and_keeps_all_rows(sources):
    rows = sorted(mixed_order(sources, {"big": 0.5, "mid": 0.3, "small": 0.15}, block_rows=2).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(sources.count()))
    assert Counter(r.source for r in rows) == Counter(r.source for r in sources.collect())
    early = Counter(r.source for r in rows[:200])
    assert abs(early["big"] - 91) <= 4 and abs(early["mid"] - 55) <= 4
    assert mixed_order(sources.where("false"), tempered_weights(sources.where("false"))).count() == 0


def _texts(rng, count, bad):
    words = [f"{a}{b}in" for a in "bdfgklmnprst" for b in "aeiou"]
    made = []
    for _ in range(count):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 120))]
        if bad:
            text += [rng.choice(["rotten", "lousy", "vile"]) for _ in range(8)]
            rng.shuffle(text)
        made.append(" ".join(text))
    return made


def test_classifier_keeps_good_and_rejects_bad_texts_without_a_label(spark):
    rng = random.Random(4)
    good, bad = _texts(rng, 400, False), _texts(rng, 100, True)
    rows = [(i, t, 1) for i, t in enumerate(good + bad)] + [(900, None, 1), (901, "", 1)]
    labels = spark.createDataFrame([(i, i < 400) for i in range(0, 500, 2)] + [(None, True), (3, None)], "doc_id long, good boolean")
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    kept = importance_sample(docs, labels)
    assert kept.columns == ["doc_id", "text", "good", "log_weight"]
    ids = {r.doc_id for r in kept.collect()}
    held_out = range(1, 500, 2)
    assert sum(i in ids for i in held_out if i < 400) >= 195
    assert sum(i in ids for i in held_out if i >= 400) <= 2
    assert importance_sample(docs, labels.where("good")).count() == len(rows)
    assert importance_sample(docs.where("false"), labels).count() == 0


def test_cut_sees_good_labels_above_many_bad_ones(spark):
    bad = spark.range(6000).selectExpr("id / 1000D - 8 as log_weight", "false as good")
    good = spark.range(3000).selectExpr("id / 10000D as log_weight", "true as good")
    assert -2.01 < _cut(bad.union(good)) <= 0


def test_words_count_whole_and_with_their_neighbours(spark):
    fill = [f"слово{i}" for i in range(40)]
    ends = {True: ["предложение", "red apple green pear"], False: ["предательство", "red pear green apple"]}
    rows = [(i, " ".join([*fill[i % 20 : i % 20 + 20], ends[i % 2 == 0][i // 2 % 2]]), i % 2 == 0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    weights = {r.doc_id: r.log_weight for r in importance_weights(docs.drop("good"), docs.select("doc_id", "good")).collect()}
    for kind in (0, 1):
        least = min(w for i, w in weights.items() if i % 2 == 0 and i // 2 % 2 == kind)
        assert least > max(w for i, w in weights.items() if i % 2 and i // 2 % 2 == kind)


def test_shards_of_the_pipeline_follow_the_mixed_order(spark):
    names = ["big"] * 20000 + ["small"] * 2000
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    rows = cut_shards(spark, mix_sources(spark, docs, ""), "").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(names)))
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, {})[r.slot] = r.source
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    share = 2000**0.7 / (2000**0.7 + 20000**0.7)
    early = [sum(s[i] == "small" for i in range(400)) / 400 for s in slots.values()]
    assert abs(sum(early) / 24 - share) < 0.01 and all(abs(e - share) < 0.04 for e in early)
    small = [sum(source == "small" for source in s.values()) for s in slots.values()]
    assert all(abs(n - 2000 / 24) <= 2 for n in small)
