"""Answering product look-ups with "bought together" suggestions.

A request's text ``q`` (stripped, lower-cased) matches the stock code equal
to it ignoring case; failing that, the products whose name contains it
ignoring case, of which the one in most baskets wins (then the smallest
code). Null or empty text matches nothing.

Substring search is turned into an equi-join: every distinct substring of
every lower-cased product name is listed once with its best product. The
index depends only on the catalogue (its size is the sum over names of
L·(L+1)/2), never on the number of requests, and requests join it by
hash like any other key, instead of testing each request against each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

ANSWER_COLUMNS = [
    "request_id",
    "matched_code",
    "rank",
    "consequent_code",
    "consequent",
    "pair_orders",
    "confidence",
    "lift",
]

DEFAULT_TOP_N = 5


def request_text(col: str = "query"):
    """Stripped, lower-cased request text; empty text becomes null."""
    q = F.lower(strip_ws(col))
    return F.when(q != F.lit(""), q)


def _ranked_products(names: DataFrame, counts: DataFrame) -> DataFrame:
    popularity = counts.select(F.col("item").alias("stock_code"), "baskets")
    return names.join(popularity, "stock_code", "left").withColumn("baskets", F.coalesce("baskets", F.lit(0)))


def _best(df: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the code in most baskets, then the smallest code."""
    return df.groupBy(key).agg(
        F.min_by(F.col("stock_code"), F.struct(-F.col("baskets"), F.col("stock_code"))).alias("stock_code")
    )


def code_index(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Lower-cased code -> the product it names (several codes may differ
    only in case)."""
    ranked = _ranked_products(names, counts).withColumn("term", F.lower("stock_code"))
    return _best(ranked, "term")


def term_lengths(requests: DataFrame) -> list[int]:
    """Distinct lengths of the requests' search terms (at most the longest
    term, a few dozen values), to index only substrings of those lengths."""
    return sorted(
        r[0] for r in requests.select(F.length(request_text("query")).alias("n")).distinct().collect() if r[0]
    )


def substring_index(names: DataFrame, counts: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Substrings of the lower-cased product names -> the best product.

    With ``lengths``, only substrings of those lengths are listed, which is
    exact for terms of those lengths; without, every substring is.
    """
    ranked = _ranked_products(names, counts).withColumn("name", F.lower("description"))
    if lengths is None:
        sizes = F.sequence(F.lit(1), F.length("name"))
    else:
        sizes = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("name"))
    by_size = ranked.filter(F.length("name") > 0).select(
        "stock_code", "baskets", "name", F.explode(sizes).alias("n")
    )
    subs = by_size.select(
        "stock_code",
        "baskets",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length("name") - F.col("n") + F.lit(1)),
                lambda s: F.substring(F.col("name"), s, F.col("n")),
            )
        ).alias("term"),
    )
    return _best(subs, "term")


def match_requests(
    requests: DataFrame, names: DataFrame, counts: DataFrame, term_lengths: list[int] | None = None
) -> DataFrame:
    """``request_id``, ``top_n`` and the matched code (null without a match)."""
    asked = requests.select("request_id", "top_n", request_text("query").alias("term"))
    by_code = code_index(names, counts).withColumnRenamed("stock_code", "code_hit")
    by_name = substring_index(names, counts, term_lengths).withColumnRenamed("stock_code", "name_hit")
    return (
        asked.join(by_code, "term", "left")
        .join(by_name, "term", "left")
        .select("request_id", "top_n", F.coalesce("code_hit", "name_hit").alias("matched_code"))
    )


def recommend_for_requests(
    requests: DataFrame,
    names: DataFrame,
    counts: DataFrame,
    recs: DataFrame,
    term_lengths: list[int] | None = None,
) -> DataFrame:
    """One row per suggestion (rank as in ``recs``, up to the request's
    ``top_n``, default 5); a request without match or suggestion gets one
    row with rank 0 and null suggestion columns."""
    matched = match_requests(requests, names, counts, term_lengths)
    r = recs.select(
        F.col("antecedent_code").alias("matched_code"),
        "rank",
        "consequent_code",
        "consequent",
        "pair_orders",
        "confidence",
        "lift",
    )
    cond = (matched["matched_code"] == r["matched_code"]) & (
        r["rank"] <= F.coalesce(matched["top_n"], F.lit(DEFAULT_TOP_N))
    )
    joined = matched.join(r, cond, "left")
    return joined.select(
        matched["request_id"],
        matched["matched_code"],
        F.coalesce(r["rank"], F.lit(0)).cast("int").alias("rank"),
        r["consequent_code"],
        r["consequent"],
        r["pair_orders"],
        r["confidence"],
        r["lift"],
    )
