"""Personal data: rules against plain patterns, and the tagger on texts it has not seen.

All names, addresses and numbers are made up for the tests.
"""

import random
import re

from ledgerlens.llm.personal_data import KINDS, luhn_holds, personal_data, rule_spans

SCHEMA = "doc_id long, text string, base int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn_holds(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((KINDS.index(kind), m.start(), m.end()))
    return sorted(out)


def card(rng):
    first = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(first + d for d in "0123456789" if luhn_holds(first + d))


def test_rules_match_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "é", "Z", "@", "@", ".", ".", "-", " ", "+", "(", ")", "7", "12", "255", "256", "00", "x.y", "4111111111111111", "\n", "1.2.3.4"]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert sorted(rule_spans(text)[0]) == plain_spans(text), repr(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000 + "@", "7" * 2_000_000, "1." * 500_000, "+1" + " " * 1_000_000, "0" * 5000 + ".0.0.1", "a@" * 500_000):
        rule_spans(text)


def sentence(rng):
    return " ".join(rng.choice(["send", "call", "the", "Garten", "été", "of", "version", "license", "room"]) for _ in range(rng.randint(3, 12)))


def test_finds_disguised_numbers_in_unseen_texts(spark):
    rng = random.Random(4)

    def number():
        return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    def one(i):
        kind = i % 6
        value = [lambda: f"{rng.choice('abc')}{rng.choice('xyz')}.{i}@mail.example.com", lambda: f"10.{i % 250}.3.{rng.randint(1, 254)}", lambda: card(rng), lambda: "+1 " + number(), lambda: f"{rng.randint(1, 9)}.0", lambda: f"token {rng.getrandbits(90):x}"][kind]()
        return i, f"{sentence(rng)} {value} {sentence(rng)}", 0

    seen = [one(i) for i in range(900)]
    unseen = [(i, f"{sentence(rng)} ", number(), f" {sentence(rng)}") for i in range(200)]
    clean = [(1000 + i, f"{sentence(rng)} {rng.randint(1, 9)}.0 {sentence(rng)} {rng.getrandbits(90):x}", 0) for i in range(200)]
    labelled = spark.createDataFrame(seen, SCHEMA)
    rows = [(i, a + n + b, 0) for i, a, n, b in unseen] + clean
    found = {r["doc_id"]: r for r in personal_data(spark.createDataFrame(rows, SCHEMA), labelled).collect()}
    right = sum(found[i]["spans"] == f"phone:{len(a)}:{len(a) + len(n)}" for i, a, n, _ in unseen)
    assert right >= 190
    assert sum(found[i]["spans"] != "" for i, *_ in clean) <= 4


def test_rule_spans_stay_and_every_row_returns(spark):
    # 4111111111111112 fails its check digit and must not come back through the tagger.
    texts = [None, "", "no data", "é mail a.b@c.example and 1.2.3.4, or 300.1.1.1", "4111111111111111 4111111111111112", "é" * 70000 + " +44 20 7946 0000", "x"]
    rows = [(i if i < 6 else None, t, 1) for i, t in enumerate(texts)] * 2
    got = personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 14
    for r in got:
        text = texts[6 if r["doc_id"] is None else r["doc_id"]] or ""
        spans = plain_spans(text)
        assert r["base"] == ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert set(filter(None, r["base"].split(","))) <= set(r["spans"].split(","))
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == i for s in spans) for i in range(4)]
    assert all("4111111111111112" not in (texts[4][int(a) : int(b)]) for r in got if r["doc_id"] == 4 for _, a, b in [s.split(":") for s in r["spans"].split(",") if s])


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
