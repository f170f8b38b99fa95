"""Market-basket analysis: item pairs, association rules, recommendations.

A basket is the set of distinct stock codes of one sales invoice. Only
baskets of 2 to 100 distinct items are eligible; they alone count in the
basket total N and in the item counts. Pairs are unordered (a < b as
strings) and counted once per basket, so a 100-item basket adds 4,950 pairs.

Scale notes. Basket sizes are counted before any list is built, so no task
ever collects more than ``max_items`` codes for one invoice, however large
the invoice. Pair counting is a narrow explode followed by an aggregation
with map-side combine; with ``prune=True`` items seen in fewer than
``min_count`` baskets are dropped before pairs are formed, which cannot
change any pair that reaches ``min_count`` (a pair is never more frequent
than either of its items).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import stored

RULE_COLUMNS = [
    "antecedent_code",
    "antecedent",
    "consequent_code",
    "consequent",
    "pair_orders",
    "support",
    "confidence",
    "lift",
]


def eligible_baskets(sales: DataFrame, item: str = "stock_code", min_items: int = 2, max_items: int = 100) -> DataFrame:
    """Sorted distinct items per sales invoice, for invoices with
    ``min_items`` to ``max_items`` distinct non-null items."""
    pairs = sales.select("invoice_no", F.col(item).alias("item")).filter(F.col("item").isNotNull()).distinct()
    sizes = (
        pairs.groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .filter(F.col("n_items").between(min_items, max_items))
    )
    # An inner join, not a semi join: Catalyst would push a semi join below
    # the distinct and clean the ledger a second time for it.
    return (
        pairs.join(sizes.select("invoice_no"), "invoice_no")
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("invoice_no", "items", F.size("items").cast("int").alias("n_items"))
    )


def basket_total(baskets: DataFrame):
    """N, the number of eligible baskets, as a scalar column."""
    return baskets.select(F.count(F.lit(1))).scalar()


def item_counts(baskets: DataFrame) -> DataFrame:
    """Eligible baskets holding each item, with the basket total N."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .withColumn("total_baskets", basket_total(baskets).cast("bigint"))
    )


def _numbered_items(baskets: DataFrame, counts: DataFrame | None, min_count: int) -> DataFrame:
    """A number for every item, or with ``counts`` for those in at least ``min_count`` baskets."""
    items = baskets.select(F.explode("items").alias("item")).distinct() if counts is None else counts.filter(F.col("baskets") >= min_count)
    # Written, as every use must see the same numbers.
    return stored(items.select("item", F.monotonically_increasing_id().alias("number")), "numbered-items")


def pair_counts(
    baskets: DataFrame, min_count: int = 20, prune: bool = False, counts: DataFrame | None = None
) -> DataFrame:
    """Baskets holding each unordered pair (item_a < item_b), keeping pairs
    seen in at least ``min_count`` baskets.

    Pairs are formed and counted by the numbers of their items, which takes far
    less memory than their codes do.
    """
    if prune and counts is None:
        counts = item_counts(baskets)
    numbered = _numbered_items(baskets, counts if prune else None, min_count)
    held = (
        baskets.select("invoice_no", F.explode("items").alias("item"))
        .join(numbered, "item")
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("number")).alias("items"))
    )
    firsts = held.select("items", F.posexplode("items").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)).alias("b"))
    frequent = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("pair_orders")).filter(F.col("pair_orders") >= min_count)
    named = frequent.join(numbered.select(F.col("number").alias("a"), F.col("item").alias("x")), "a").join(
        numbered.select(F.col("number").alias("b"), F.col("item").alias("y")), "b"
    )
    return named.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"), "pair_orders")


def pair_metrics(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Support, both confidences and lift of every counted pair.

    support = n/N, confidence_ab = n/c_a, confidence_ba = n/c_b and
    lift = n·N/(c_a·c_b).
    """
    ca = counts.select(F.col("item").alias("item_a"), F.col("baskets").alias("count_a"), "total_baskets")
    cb = counts.select(F.col("item").alias("item_b"), F.col("baskets").alias("count_b"))
    n = F.col("pair_orders").cast("double")
    big_n = F.col("total_baskets").cast("double")
    return (
        pairs.join(ca, "item_a")
        .join(cb, "item_b")
        .select(
            "item_a",
            "item_b",
            "pair_orders",
            "count_a",
            "count_b",
            (n / big_n).alias("support"),
            (n / F.col("count_a")).alias("confidence_ab"),
            (n / F.col("count_b")).alias("confidence_ba"),
            (n * big_n / (F.col("count_a").cast("double") * F.col("count_b"))).alias("lift"),
            "total_baskets",
        )
    )


def lift_exceeds(min_lift: float = 1.2):
    """Exact test of lift > ``min_lift`` as n·N > min_lift·c_a·c_b in decimals."""
    whole = "decimal(20,0)"
    lhs = F.col("pair_orders").cast(whole) * F.col("total_baskets").cast(whole)
    rhs = F.col("count_a").cast(whole) * F.col("count_b").cast(whole) * F.lit(Decimal(str(min_lift)))
    return lhs > rhs


def _with_names(rules: DataFrame, names: DataFrame) -> DataFrame:
    a = names.select(F.col("stock_code").alias("antecedent_code"), F.col("description").alias("_a_name"))
    c = names.select(F.col("stock_code").alias("consequent_code"), F.col("description").alias("_c_name"))
    return (
        rules.join(a, "antecedent_code", "left")
        .join(c, "consequent_code", "left")
        .withColumns(
            {
                "antecedent": F.coalesce("_a_name", "antecedent_code"),
                "consequent": F.coalesce("_c_name", "consequent_code"),
            }
        )
    )


def directed_rules(metrics: DataFrame, names: DataFrame, min_lift: float = 1.2) -> DataFrame:
    """One rule per pair in the direction of higher confidence (a tie gives
    a -> b), named, with a ``strong`` flag for the exact lift test."""
    forward = F.col("confidence_ab") >= F.col("confidence_ba")
    rules = metrics.select(
        F.when(forward, F.col("item_a")).otherwise(F.col("item_b")).alias("antecedent_code"),
        F.when(forward, F.col("item_b")).otherwise(F.col("item_a")).alias("consequent_code"),
        "pair_orders",
        "support",
        F.when(forward, F.col("confidence_ab")).otherwise(F.col("confidence_ba")).alias("confidence"),
        "lift",
        lift_exceeds(min_lift).alias("strong"),
    )
    return _with_names(rules, names).select(*RULE_COLUMNS, "strong")


def association_rules(metrics: DataFrame, names: DataFrame) -> DataFrame:
    return directed_rules(metrics, names).select(*RULE_COLUMNS)


def two_way_rules(metrics: DataFrame, names: DataFrame, min_lift: float = 1.2) -> DataFrame:
    """Both directions of every pair whose lift exceeds ``min_lift``."""
    both = metrics.filter(lift_exceeds(min_lift)).select(
        "pair_orders",
        "support",
        "lift",
        F.inline(
            F.array(
                F.struct(
                    F.col("item_a").alias("antecedent_code"),
                    F.col("item_b").alias("consequent_code"),
                    F.col("confidence_ab").alias("confidence"),
                ),
                F.struct(
                    F.col("item_b").alias("antecedent_code"),
                    F.col("item_a").alias("consequent_code"),
                    F.col("confidence_ba").alias("confidence"),
                ),
            )
        ),
    )
    return _with_names(both, names).select(*RULE_COLUMNS)


def top_associations(
    metrics: DataFrame, names: DataFrame, min_count: int = 50, min_lift: float = 1.2, n: int = 20
) -> DataFrame:
    """The ``n`` strongest rules seen in at least ``min_count`` baskets with
    lift above ``min_lift``, by count, confidence and lift."""
    from ledgerlens.operators.sales import ranked_rows

    order = [
        F.desc("pair_orders"),
        F.desc("confidence"),
        F.desc("lift"),
        F.asc("antecedent_code"),
        F.asc("consequent_code"),
    ]
    rules = directed_rules(metrics.filter(F.col("pair_orders") >= min_count), names, min_lift)
    top = rules.filter("strong").orderBy(*order).limit(n)
    return ranked_rows(top, order).select("rank", *RULE_COLUMNS)


def recommendations(two_way: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` consequents per antecedent by count, confidence, lift.

    Spark plans the ``row_number() <= k`` filter as a per-group limit that
    runs before the shuffle as well as after it.
    """
    w = Window.partitionBy("antecedent_code").orderBy(
        F.desc("pair_orders"), F.desc("confidence"), F.desc("lift"), F.asc("consequent_code")
    )
    return (
        two_way.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*RULE_COLUMNS, "rank")
    )
