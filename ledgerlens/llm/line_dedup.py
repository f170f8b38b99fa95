"""Line dedup: remove runs of lines that occur earlier in the corpus.

The smallest passages that count as repeats are three neighbouring lines, or
fewer of many words. Winnowing names each passage by its line with the least
hash, its fingerprint. Equal passages have the same one, so a passage whose
fingerprint occurs only once can't be a repeat, and most text goes no further.
From the other fingerprints, passages reach out both ways and are compared
whole; those that occur earlier join up to the runs that are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import join_checked
from ledgerlens.plans.workspace import stored

#: Neighbouring lines that count as a repeat, however short they are.
RUN = 3
#: Words from which fewer lines count as a repeat too.
LONG_PASSAGE = 50
#: White space within a line.
SPACE = "\t\r\f\x0b "
#: The hash of a blank line, so that other lines are fingerprints before it.
BLANK = 2**63 - 1


def _passages(texts: DataFrame) -> DataFrame:
    """One row per passage: its first ``line``, ``span`` in lines and ``code``, and the hash ``print`` and line ``print_at`` of its fingerprint."""
    bare = F.transform(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE)))
    codes = F.transform("bare", lambda line: F.when(line == "", BLANK).otherwise(F.xxhash64(line)))
    words = F.transform("bare", lambda line: F.size(F.array_remove(F.split(F.translate(line, SPACE, " " * len(SPACE)), " "), "")))
    lines = texts.withColumn("bare", bare).select("doc_id", "digest", codes.alias("codes"), words.alias("words"))

    def passage(start: Column, span: int) -> Column:
        parts = F.slice("codes", start + 1, span)
        least = F.array_min(parts)
        found = F.struct(
            start.alias("line"), F.lit(span).alias("span"), F.xxhash64(F.lit(span), parts).alias("code"),
            least.alias("print"), (start + F.array_position(parts, least).cast("int") - 1).alias("print_at"),
        )
        n_words = sum((F.get("words", start + k) for k in range(1, span)), F.get("words", start))
        return F.when((start + span <= F.size("codes")) & (F.lit(span == RUN) | (n_words >= LONG_PASSAGE)), found)

    starts = F.sequence(F.lit(0), F.size("codes") - 1)
    passages = F.transform(starts, lambda start: F.array_compact(F.array(*[passage(start, span) for span in range(1, RUN + 1)])))
    return lines.select("doc_id", "digest", F.inline(F.flatten(passages)))


def _repeated(rows: DataFrame, key: str, line: str) -> DataFrame:
    """The values of ``key`` that occur at several places, each with the ``first`` of them."""
    here = F.struct("doc_id", "digest", F.col(line).alias("line"))
    return rows.groupBy(key).agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first <> last").select(key, "first")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove every line that lies in a passage which also occurs earlier.

    A passage is three neighbouring lines, or one or two with ``LONG_PASSAGE``
    words. Earlier means in a text with a smaller doc_id, or further up in the
    same text; overlaps count, and what is removed there still counts. White
    space around a line doesn't matter. Returns one row per row of ``docs``:
    ``doc_id``, ``text`` without the removed lines, ``n_lines`` and
    ``n_removed``. A null text stays null and has no lines. Rows equal in doc_id
    and text count as one and come out alike; null doc_ids come before all others.
    """
    texts = docs.select("doc_id", "text").withColumn("digest", F.xxhash64("text"))
    passages = stored(_passages(texts.where("text is not null")), "passages")
    prints = stored(_repeated(passages, "print", "print_at").select("print"), "fingerprints")
    likely = stored(join_checked(passages, prints, ["print"], "left_semi").drop("print", "print_at"), "likely-repeats")
    first = stored(_repeated(likely, "code", "line"), "first-places")
    later = join_checked(likely, first, ["code"], "inner").where(F.struct("doc_id", "digest", "line") > F.col("first"))

    in_doc = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("in_doc")
    gone = later.select(in_doc, F.col("digest").alias("in_text"), F.explode(F.sequence("line", F.expr("line + span - 1"))).alias("line"))
    cuts = stored(gone.groupBy("in_doc", "in_text").agg(F.collect_set("line").alias("gone")), "repeated-lines")

    joined = join_checked(texts.select("doc_id", "text", in_doc, F.col("digest").alias("in_text")), cuts, ["in_doc", "in_text"], "left")
    split = joined.withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    split = split.withColumn("left", F.when(F.col("gone").isNotNull(), left))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines"))
    return split.select(
        "doc_id", F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")).alias("text"),
        n_lines.cast("long").alias("n_lines"), F.when(F.col("left").isNull(), 0).otherwise(F.size("lines") - F.size("left")).cast("long").alias("n_removed"),
    )
