"""Operators on texts against brute-force versions. All rows are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import benchmark_matches, common_length
from ledgerlens.llm.html_text import main_text, page_texts
from ledgerlens.llm.licences import KNOWN, TEXTS, licence_matches
from ledgerlens.llm.line_dedup import without_repeated_lines
from ledgerlens.llm.ngram_join import LEAF, near_duplicate_groups, search
from ledgerlens.llm.outliers import quality_verdicts, text_statistics
from ledgerlens.llm.repeats import repeated_strings
from ledgerlens.llm.shared import connected_groups

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(rng, words, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(words))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(seed=3):
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(6, 150)) for _ in range(25)]
    texts = base + [edited(rng, rng.choice(base), rng.randrange(0, 6)) for _ in range(60)]
    passage = prose(rng, 40)
    texts += [f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}" for _ in range(8)]
    texts += [None, "", " \n\t ", "one", "one", "One", "a b c d", "a\x0bb c d", "a b c d e", "aaaa " * 90, "\n".join(["same line here"] * 9), "é" * 130]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus()
    return rows, spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_equal_all_pairs(docs):
    rows, frame = docs
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_groups_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (7, "k l m n o p"), (7, "a b c d e f"), (None, "k l m n o p"), (None, "alone here"), (9, None)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    found = sorted(tuple(r) for r in near_duplicate_groups(frame).fillna(-1).collect())
    assert found == [(-1, 1, -1), (-1, 2, 1), (1, 2, 1), (1, 2, 1), (7, 2, 1), (7, 2, 1), (9, 0, 9)]
    assert near_duplicate_groups(frame.where("false")).count() == 0


def test_tree_search_loses_no_pair():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (5 * LEAF, 16)) + (np.arange(5 * LEAF) // 7)[:, None] % 3
    sizes = counts.sum(axis=1)
    a, b = search(counts, sizes, 80)
    i, j = np.triu_indices(len(sizes), 1)
    near = np.minimum(counts[i], counts[j]).sum(axis=1) * 180 >= 80 * (sizes[i] + sizes[j])
    assert sorted(zip(a, b, strict=True)) == sorted(zip(i[near], j[near], strict=True))


def test_connected_groups_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (101, 100)]
    found = {r.id: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_removed_strings_equal_brute_force(docs):
    rows, frame = docs
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        spans = int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = repeated_strings(frame).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in found} == expected


def test_removed_strings_of_odd_rows(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    frame = spark.createDataFrame([(4, text), (None, text), (None, None), (5, text[1:] + "!"), (5, text[1:] + "!")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed > 0) for r in repeated_strings(frame).collect())
    assert found == [(0, False), (0, False), (4, True), (5, True), (5, True)]
    assert repeated_strings(frame.where("false")).count() == 0


def test_statistics_equal_brute_force(docs):
    rows, frame = docs
    found = {r.doc_id: r for r in text_statistics(frame).collect()}
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, int(rng.lognormvariate(5, 0.6)) + 12), "en", None) for i in range(400)]
    rows += [(1000 + i, " ".join(f"w{k}###" for k in range(80)), "en", None) for i in range(20)] + [(2000, None, None, "x"), (2001, "too short", "en", None)]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(400))
    assert not any(found[i].kept for i in found if i >= 1000)
    assert found[2000].base_failed and found[2001].base_failed and not found[1000].base_failed
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_line_runs_equal_brute_force(spark, docs):
    rng = random.Random(8)
    long, half, other, tail = prose(rng, 60), prose(rng, 30), prose(rng, 25), ["short one", "short two"]
    parts = [[long, *tail], [half, other], [long], tail, [other, half], ["short two", long], ["a", "b", "c"], [tail[1], half]]
    rows = docs[0] + [(1000 + i, "\n".join(sum(([prose(rng, 5), *rng.choice(parts)] for _ in range(3)), [])), "en", "a") for i in range(40)]
    seen, expected = set(), {}
    for i, text, *_ in rows:
        lines = text.split("\n") if text is not None else []
        bare = [x.strip(" \t\r\f\x0b") for x in lines]
        gone = set()
        for k in range(len(lines)):
            for span in (1, 2, 3):
                passage = tuple(bare[k : k + span])
                if len(passage) == span and (span == 3 or sum(len(WORD.findall(x)) for x in passage) >= 50):
                    gone.update(range(k, k + span) if passage in seen else [])
                    seen.add(passage)
        left = "\n".join(x for k, x in enumerate(lines) if k not in gone)
        expected[i] = (len(lines), len(gone), left if text is not None else None)
    frame = spark.createDataFrame(rows, SCHEMA)
    found = without_repeated_lines(frame).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found} == expected
    assert without_repeated_lines(frame.where("false")).count() == 0


def test_lines_known_from_separate_places_are_kept(spark):
    texts = ["alpha\nbeta", "beta\ngamma", "alpha\nbeta\ngamma", "delta\nalpha\nbeta\ngamma"]
    found = without_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate([*texts[:3], "delta"]))


def test_line_dedup_of_odd_rows(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc\nd"), (4, "a\nb\nc"), (5, "x\ny\nz"), (5, "x\ny\nz"), (6, None), (7, "")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, line int")
    found = sorted((r.doc_id or 0, r.n_lines, r.n_removed) for r in without_repeated_lines(frame).collect())
    assert [r for r in found if r[0]] == [(4, 3, 3), (5, 3, 0), (5, 3, 0), (6, 0, 0), (7, 1, 0)]
    assert sum(removed for doc, _, removed in found if not doc) == 3


def test_licence_texts_match_in_any_dress(spark):
    mit = next(t for t in KNOWN["MIT"] if len(t) > 500)
    rows = [
        (1, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(",", " ,")),
        (2, "Some words.\nlicensed under the APACHE licence, version 2.0\nmore"),
        (3, "Released under the MIT License. Or not."),
        (4, None),
        (5, ""),
        (6, f"Read me\n\n{mit}\n\nThe end"),
    ]
    found = {(r.doc_id, r.license_id, r.whole_text) for r in licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT", True), (2, "Apache-2.0", False), (6, "MIT", False)}


def test_full_licence_texts_match_alone_and_inside_a_text(spark):
    full = {path.stem: path.read_text(encoding="utf-8") for path in TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-3-Clause", "MIT"} <= set(full)
    names = sorted(full)
    rows = [(i, full[name]) for i, name in enumerate(names)] + [(100 + i, f"Read me\n\n{full[name]}\n\nThe end") for i, name in enumerate(names)]
    mit = full["MIT"][full["MIT"].index("Permission") :]
    rows += [(200, f"MIT License\n\nCopyright (c) 2021 Some Body\n\n{mit}"), (201, f"The MIT License (MIT)\n\n{mit}")]
    found = {(r.doc_id, r.license_id, r.whole_text) for r in licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name, True) for i, name in enumerate(names)} | {(100 + i, name, False) for i, name in enumerate(names)} <= found
    assert {(200, "MIT", True), (201, "MIT", True)} <= found


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies to give you the very best of this site, really and truly.</div>
<div class="wrap"><div class="content"><h1>Head &amp; line</h1><p>One <i>two</i>three, a long paragraph of the article that goes on and on.
<p>Short.<form><p>Your mail</p></form><p>Another long<br>paragraph of the article, which has many words as well.</div>
<div class="sidebar"><p>Most read things on the whole web site of today and yesterday.</p></div>
<section id="comments"><p>I think this article is great and want to say so at length.</p></section></div><footer>(c)</footer></body></html>"""


def test_page_gives_only_its_article(spark):
    text = (
        "Head & line One twothree, a long paragraph of the article that goes on and on. Short. "
        "Another long paragraph of the article, which has many words as well."
    )
    assert main_text(PAGE) == text
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>cut <b")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0) and found[4][0].startswith("cut")


def test_marked_wrappers_around_the_article_are_kept():
    body = "<p>A long paragraph of the article that goes on and on, up to its end.</p>" * 6
    side = "<div class='sidebar'><p>Most read things on the whole web site.</p></div>"
    text = " ".join(["A long paragraph of the article that goes on and on, up to its end."] * 6)
    assert main_text(f"<body><div class='content-sidebar-wrap'><article>{body}</article>{side}</div></body>") == text
    assert main_text(f"<body><div class='has-sidebar'><div class='post no-comments'>{body}</div>{side}</div></body>") == text
    comments = f"<div id='comments'><article>{body.replace('article', 'comment')}</article></div>"
    assert main_text(f"<body><article>{body}</article>{comments}</body>") == text


def test_unclosed_and_all_enclosing_page_parts_keep_the_article():
    body = "<p>A long paragraph of the article that goes on and on, up to its end.</p>" * 6
    text = " ".join(["A long paragraph of the article that goes on and on, up to its end."] * 6)
    menu = "<ul><li><a href='/'>Home</a><li><a href='/b'>About</a></ul>"
    assert main_text(f"<html><head><title>T</title><meta name='a'><body>{body}</body></html>") == text
    assert main_text(f"<head><title>T</title><div>{body}</div>") == text
    assert main_text(f"<body><form action='/'><nav>{menu}</nav><div>{body}</div><input name='q'></form></body>") == text
    assert main_text(f"<body><nav>{menu}<article>{body}</article><footer>(c) us</footer></body>") == text
    assert main_text(f"<body><nav>{menu}<div>{body}</div></body>") == text
    assert main_text(f"<body><article><p>Short one.</p></article><div class='comments'>{body}</div></body>") == "Short one."
    assert main_text(f"<body><header><h1>Site</h1></header><nav>{menu}</nav><footer>(c) us</footer></body>") == ""


def test_deep_nesting_takes_time_in_proportion():
    start = time.perf_counter()
    assert main_text("<div>a<b>" * 100_000).startswith("a a a")
    assert time.perf_counter() - start < 30


def test_benchmark_items_are_found_word_for_word_and_reworded(spark):
    rng = random.Random(9)
    items = [prose(rng, 30, 400) for _ in range(20)]
    rows = [(i, prose(rng, 200, 400)) for i in range(60)]
    rows += [(100 + i, f"{prose(rng, 90, 400)} {item}, {prose(rng, 70, 400)}") for i, item in enumerate(items)]
    rows += [(200 + i, f"{prose(rng, 50, 400)} {edited(rng, item, 4)} {prose(rng, 70, 400)}") for i, item in enumerate(items)]
    rows += [(300, None), (301, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "w1é w2é")], "item_id long, text string")
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(frame, benchmark).collect()}
    assert found == {(100 + i, i) for i in range(20)} | {(200 + i, i) for i in range(20)}
    assert benchmark_matches(frame, benchmark.where("false")).count() == 0
    assert benchmark_matches(frame.where("false"), benchmark).count() == 0


def test_benchmark_items_in_many_texts_short_or_without_spaces_are_found(spark):
    rng = random.Random(12)
    hot, short, unspaced = prose(rng, 30), "Who wrote Emma?", "水在什么温度下沸腾"
    rows = [(i, f"{prose(rng, 20)} {hot} {prose(rng, 10)}" if i % 2 else prose(rng, 60)) for i in range(100)]
    rows += [(200, f"{prose(rng, 90)} who wrote\nEmma {prose(rng, 9)}"), (201, "who wrote Emmanuel"), (202, f"请问{unspaced}？答案是一百度")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, hot), (2, short), (3, unspaced), (4, "?!")], "item_id long, text string")
    expected = {(i, 1) for i in range(1, 100, 2)} | {(200, 2), (202, 3)}
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(frame, benchmark).collect()} == expected
    found = benchmark_matches(frame, benchmark.where("item_id > 1")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 2), (202, 3)}


def test_common_length_equals_table():
    rng = random.Random(2)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_length(a, b) == table[-1, -1]


def test_copies_edited_in_their_own_ways_join_through_their_original(spark):
    """Each copy is close to the original only; the original is not the first of them."""
    rng = random.Random(12)
    words = prose(rng, 400).split()
    copies = []
    for _ in range(60):
        edited = list(words)
        for at in rng.sample(range(0, 400, 6), 8):
            edited[at] = prose(rng, 1) + "x"
        copies.append(" ".join(edited))
    rows = [(i, t, "en", "a") for i, t in enumerate([*copies[:30], " ".join(words), *copies[30:]])]
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in groups} == {0} and len(groups) == 61
