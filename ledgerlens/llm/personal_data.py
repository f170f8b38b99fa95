"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Rules find the plain forms. A character tagger learns from their spans, and
from disguised copies of them, to find forms that no rule names, such as a
phone number without its ``+`` or an address with blanks around the ``@``.
Every span holds a digit or an ``@``, so the tagger reads the windows around
those characters; everything else can't start, continue or end a span.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.char_tagger import BLANK, WINDOW, Tagger, char_classes, decode, train
from ledgerlens.llm.hashing import text_bytes

KINDS = ("email", "ip", "card", "phone")
#: Training windows of each kind, and of none, at most.
WINDOWS_PER_KIND = 500
STEP = WINDOW // 2
_BATCH = 1024

Span = tuple[int, int, int]

# Possessive repeats and the look-behinds keep every search linear in the text.
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MAILBOX = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGIT = re.compile(r"[0-9]")


def luhn_holds(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    ones = [int(d) for d in reversed(digits)]
    return (sum(ones[::2]) + sum(sum(divmod(2 * d, 10)) for d in ones[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    before = 0
    for host in _HOST.finditer(text):
        start = at = host.start()
        while start > before and text[start - 1] in _MAILBOX:
            start -= 1
        if start < at:
            yield start, host.end()
            before = host.end()


def _is_valid(kind: int, found: str) -> bool:
    digits = "".join(_DIGIT.findall(found))
    if KINDS[kind] == "ip":
        parts = [p.lstrip("0") or "0" for p in re.findall("[0-9]+", found)]
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 16 <= len(digits) <= 19 and luhn_holds(digits)
    if KINDS[kind] == "phone":
        return 8 <= len(digits) <= 15
    return "@" in found


def rule_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans (kind, start, end) in code points, and the look-alikes that failed their check."""
    spans = [(0, *s) for s in _emails(text)] if "@" in text else []
    refused = []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            if _is_valid(kind, m.group()):
                spans.append((kind, m.start(), m.end()))
            elif pattern is not _CARD or 16 <= len(_DIGIT.findall(m.group())) <= 19:
                refused.append(m.span())
    return spans, refused


def span_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in sorted(spans))


def _signs(column: pa.Array) -> np.ndarray:
    """The texts that hold a digit or an ``@``."""
    data, bounds = text_bytes(column)
    at = np.flatnonzero(((data >= 48) & (data <= 57)) | (data == 64))
    return np.unique(np.searchsorted(bounds, at, side="right") - 1)


def _windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and characters of the windows around digits and ``@``; each place lies in two windows."""
    chars = char_classes(text)
    near = np.flatnonzero(((chars >= 48) & (chars <= 57)) | (chars == 64)) // STEP
    starts = np.union1d(near, np.maximum(near - 1, 0)) * STEP
    padded = np.concatenate([chars, np.full(WINDOW, BLANK)])
    return starts, padded[starts[:, None] + np.arange(WINDOW)]


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, chars, tags = [], [], []
        for i in _signs(batch.column("text")).tolist():
            text = batch.column("text")[i].as_py()
            if "spans" in batch.schema.names:
                spans = [(KINDS.index(s["kind"]), s["start"], s["end"]) for s in batch.column("spans")[i].as_py() or []]
            else:
                spans, _ = rule_spans(text)
            all_tags = np.zeros(len(text) + WINDOW, dtype=np.uint8)
            for kind, start, end in spans:
                all_tags[start:end] = 2 + 2 * kind
                all_tags[start] = 1 + 2 * kind
            starts, cut = _windows(text)
            own = all_tags[starts[:, None] + np.arange(WINDOW)]
            kinds += own.max(axis=1).tolist()
            chars += [c.tobytes() for c in cut.astype(np.uint8)]
            tags += [t.tobytes() for t in own]
        yield pa.record_batch({"kind": pa.array(kinds, pa.int32()), "chars": pa.array(chars, pa.binary()), "tags": pa.array(tags, pa.binary())})


def _without(chars: np.ndarray, tags: np.ndarray, drop: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """A window without the characters to ``drop``; what is left of the phone number at ``start`` begins anew."""
    tags = tags.copy()
    tags[start + np.argmin(drop[start:])] = 1 + 2 * KINDS.index("phone")
    room = (0, int(drop.sum()))
    return np.pad(chars[~drop], room, constant_values=BLANK), np.pad(tags[~drop], room)


def _disguised(chars: np.ndarray, tags: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Copies of a window whose phone number lost its country, then its brackets, or whose ``@`` stands between blanks."""
    phone, email = 1 + 2 * KINDS.index("phone"), 1 + 2 * KINDS.index("email")
    places = np.arange(WINDOW)
    for start in np.flatnonzero(tags == phone).tolist():
        own = (places > start) & (tags == phone + 1)
        country = np.flatnonzero(own & (chars == ord(" ")))[:1]
        if len(country) and own[country[0] + 1 :].any():
            drop = (places >= start) & (places <= country[0])
            yield _without(chars, tags, drop, start)
            yield _without(chars, tags, drop | (own & np.isin(chars, [ord("("), ord(")")])), start)
    for at in np.flatnonzero((chars == ord("@")) & (tags == email + 1))[:1].tolist():
        yield np.insert(chars, [at, at + 1], ord(" "))[:WINDOW], np.insert(tags, [at, at + 1], email + 1)[:WINDOW]


def train_on_spans(docs: DataFrame, windows_per_kind: int = WINDOWS_PER_KIND) -> Tagger | None:
    """Train the tagger on labelled texts.

    ``docs`` has ``text`` and, if people labelled it, ``spans``: an array of
    ``kind``, ``start`` and ``end``. Without that column the rules label it. At
    most ``windows_per_kind`` different windows of each kind, and as many
    without any, are used; hashes choose them. Gives None if there are none.
    """
    columns = ["text"] + [c for c in docs.columns if c == "spans"]
    windows = docs.select(*columns).mapInArrow(_labelled, "kind int, chars binary, tags binary").dropDuplicates(["chars"])
    order = Window.partitionBy("kind").orderBy(F.xxhash64("chars"), "chars")
    kinds = windows.withColumn("kind", F.floor((F.col("kind") + 1) / 2)).withColumn("place", F.row_number().over(order))
    rows = kinds.where(F.col("place") <= windows_per_kind).orderBy("kind", "place").toArrow()
    if not rows.num_rows:
        return None
    chars = np.stack([np.frombuffer(c, dtype=np.uint8) for c in rows["chars"].to_pylist()]).astype(np.int64)
    tags = np.stack([np.frombuffer(t, dtype=np.uint8) for t in rows["tags"].to_pylist()]).astype(np.int64)
    more = [copy for c, t in zip(chars, tags, strict=True) for copy in _disguised(c, t)]
    if more:
        chars, tags = np.concatenate([chars, [c for c, _ in more]]), np.concatenate([tags, [t for _, t in more]])
    return train(chars, tags, len(KINDS))


def _best_apart(found: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlaps whose scores add up to the most."""
    found = sorted(found, key=lambda f: f[1][2])
    ends = [span[2] for _, span in found]
    totals, chosen = [0.0], []
    for i, (score, (_, start, _)) in enumerate(found):
        before = bisect_right(ends, start, hi=i)
        taken = totals[before] + score > totals[i]
        chosen.append(before if taken else None)
        totals.append(totals[before] + score if taken else totals[i])
    out, i = [], len(found)
    while i:
        if chosen[i - 1] is None:
            i -= 1
        else:
            out.append(found[i - 1][1])
            i = chosen[i - 1]
    return out


def _tagged_spans(text: str, starts: np.ndarray, tags: np.ndarray, lead: np.ndarray) -> list[Span]:
    """Spans of all windows of one text, reconciled over the whole text."""
    found = []
    for w, begin in zip(*np.nonzero(tags % 2 == 1), strict=True):
        inside = tags[w, begin] + 1
        rest = np.flatnonzero(tags[w, begin + 1 :] != inside)
        end = begin + 1 + (rest[0] if len(rest) else WINDOW - begin - 1)
        start = int(starts[w]) + int(begin)
        # A span that its window cuts off stands whole in a neighbouring one.
        if (end == WINDOW and starts[w] + WINDOW < len(text)) or (begin == 0 and start > 0):
            continue
        kind = int(inside) // 2 - 1
        part = text[start : int(starts[w] + end)]
        if part == part.strip() and _is_valid(kind, part):
            found.append((float(lead[w, begin:end].sum()), (kind, start, start + len(part))))
    return _best_apart(found)


def _finder(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts = np.zeros((len(KINDS), n), dtype=np.int64)
            base, spans = [""] * n, [""] * n
            texts = {i: batch.column("text")[i].as_py() for i in _signs(batch.column("text")).tolist()}
            for group in _groups(texts):
                cuts = [_windows(texts[i]) for i in group]
                tags, lead = _decoded(model.value, np.concatenate([chars for _, chars in cuts]))
                at = 0
                for i, (starts, _) in zip(group, cuts, strict=True):
                    here = slice(at, at + len(starts))
                    at += len(starts)
                    sure, refused = rule_spans(texts[i])
                    taken = np.zeros(len(texts[i]), dtype=bool)
                    for start, end in [s[1:] for s in sure] + refused:
                        taken[start:end] = True
                    extra = [s for s in _tagged_spans(texts[i], starts, tags[here], lead[here]) if not taken[s[1] : s[2]].any()]
                    for kind, *_ in sure:
                        counts[kind, i] += 1
                    base[i], spans[i] = span_text(sure), span_text(sure + extra)
            columns = {f"n_{kind}": pa.array(counts[k]) for k, kind in enumerate(KINDS)}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **columns, "base": pa.array(base), "spans": pa.array(spans)})

    return run


def _groups(texts: dict[int, str]) -> Iterator[list[int]]:
    """Runs of texts whose windows are decoded together."""
    group, size = [], 0
    for i, text in texts.items():
        group.append(i)
        size += len(text)
        if size > 1 << 20:
            yield group
            group, size = [], 0
    if group:
        yield group


def _decoded(model: Tagger | None, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if model is None:
        return np.zeros(chars.shape, dtype=np.int64), np.zeros(chars.shape)
    parts = [decode(model, chars[i : i + _BATCH]) for i in range(0, len(chars), _BATCH)]
    return np.concatenate([t for t, _ in parts]), np.concatenate([s for _, s in parts])


def personal_data(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Find the personal data of every text.

    The tagger is trained on ``labelled`` (see ``train_on_spans``), or on the
    texts themselves with the rules' spans as labels. It only adds spans: those
    of the rules stay, and numbers that failed a rule's check stay out.

    One row for each row of ``docs``, repeated and null ones included; a null
    text is empty. Columns: ``doc_id``, the number of rule spans of each kind,
    ``base`` (the rules' spans) and ``spans`` (all), both as
    ``kind:start:end`` in code points, joined by commas.
    """
    model = train_on_spans(docs if labelled is None else labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_finder(shared), schema)
