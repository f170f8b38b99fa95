"""Positions and running totals over a global order, without one big task.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into a
single partition. ``running_totals`` instead cuts the key range into
buckets, runs the window inside each bucket, and adds the totals of all
earlier buckets, taken from a table with one row per bucket.

Bucket boundaries are full sort keys picked from a small sample (its size
depends on the bucket count, not on the data), fixed once on the driver and
applied as literals; a row finds its bucket by binary search over them.
Every use of the bucket column therefore sees the same
assignment, even if an upstream shuffle returns rows in another order on a
retry. Because the order is total (unique keys), no bucket can hold more
than about its share of rows. The answer is exact; boundaries affect only
balance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import stored

BUCKET = "_range_bucket"
# Sampled keys per bucket when choosing boundaries.
SAMPLE_PER_BUCKET = 64


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _order_keys(order: Sequence[Column | str | tuple]) -> list[tuple[str, bool]]:
    keys = []
    for o in order:
        if isinstance(o, tuple):
            keys.append((o[0], bool(o[1])))
        else:
            keys.append((o, True))
    return keys


def range_buckets(df: DataFrame, keys: list[tuple[str, bool]], n_buckets: int) -> Column:
    """A bucket id, monotone in the sort order, from sampled boundaries."""
    if n_buckets <= 1:
        return F.lit(0)
    names = [k for k, _ in keys]
    types = dict(df.dtypes)
    sortable = [F.col(k) if asc else -F.col(k) for k, asc in keys]
    n = df.count()
    if n == 0:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_BUCKET * n_buckets / n)
    # Each key comes as its value, to sort by, and as the text of the boundary.
    both = [*[s.alias(f"v{i}") for i, s in enumerate(sortable)], *[s.cast("string").alias(f"t{i}") for i, s in enumerate(sortable)]]
    sample = df.sample(fraction=fraction, seed=17).select(*both).collect()
    ordered = [r[len(keys) :] for r in sorted(sample, key=lambda r: tuple((v is not None, v) for v in r[: len(keys)]))]
    if not ordered:
        return F.lit(0)
    cuts = []
    for i in range(1, n_buckets):
        b = ordered[min(len(ordered) - 1, (i * len(ordered)) // n_buckets)]
        if not cuts or cuts[-1] != b:
            cuts.append(b)

    def literal(text: str | None, kind: str) -> str:
        return f"cast({'null' if text is None else f"cast(X'{text.encode().hex()}' as string)"} as {kind})"

    # The optimizer folds the boundaries into one constant, so the plan
    # doesn't grow with their number.
    boundaries = F.expr("array(" + ", ".join(f"struct({', '.join(literal(t, types[k]) for t, k in zip(b, names))})" for b in cuts) + ")")
    key_struct = F.struct(*[s.alias(f"col{i}") for i, s in enumerate(sortable, 1)])
    # The bucket is the number of cuts below the key, found bit by bit from the highest.
    bits = F.array(*[F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(
        bits, F.lit(0), lambda below, bit: F.when(key_struct > F.get(boundaries, below + bit - 1), below + bit).otherwise(below)
    )


def running_totals(
    df: DataFrame,
    order: Sequence[str | tuple],
    sums: Mapping[str, Column] | None = None,
    position: str = "position",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and inclusive running sums.

    ``order`` lists column names, or (name, ascending) pairs; a descending
    key must be numeric. It must be a total order (end it with a unique key)
    for the positions to be deterministic. ``sums`` maps an output name to
    the column to accumulate; use decimals where the sum must be exact.
    """
    keys = _order_keys(order)
    sums = dict(sums or {})
    value_names = {f"_v_{i}": expr for i, expr in enumerate(sums.values())}
    staged = df.withColumns(value_names) if value_names else df
    bucketed = staged.withColumn(BUCKET, range_buckets(staged, keys, _bucket_count(df, n_buckets)))
    sort = [F.col(k).asc_nulls_first() if asc else F.col(k).desc_nulls_last() for k, asc in keys]

    inside = Window.partitionBy(BUCKET).orderBy(*sort)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumns(
        {"_pos_in": F.row_number().over(inside), **{f"_cum{v}": F.sum(v).over(upto) for v in value_names}}
    )
    per_bucket = bucketed.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_t{v}") for v in value_names]
    )
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: bounded by n_buckets, so this global window is cheap.
    offsets = per_bucket.select(
        BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{v}").over(before), F.lit(0)).alias(f"_off{v}") for v in value_names],
    )
    joined = within.join(F.broadcast(offsets), BUCKET)
    out_cols = {position: (F.col("_pos_in") + F.col("_off_n")).cast("bigint")}
    for out_name, v in zip(sums.keys(), value_names):
        out_cols[out_name] = F.col(f"_cum{v}") + F.col(f"_off{v}")
    helper = [BUCKET, "_pos_in", "_off_n", *value_names]
    helper += [f"_cum{v}" for v in value_names] + [f"_off{v}" for v in value_names]
    return joined.withColumns(out_cols).drop(*helper)


def exact_medians(long: DataFrame, key: str, value: str, n_buckets: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``key`` over a long (key, value) table.

    Values are first counted per distinct (key, value), then placed in one
    global order by (key, value) with running counts, so no task ever holds
    all values of a key. With an even count the two middle values are
    averaged. Nulls are skipped; a key with no values is absent. ``key`` names
    a measure, so it has few distinct values and their totals are broadcast.
    The counts are written first, as placing them reads them several times.
    """
    counted = long.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    counted = stored(counted, "value-counts")
    ranked = running_totals(counted, [key, value], {"_cum": F.col("_c")}, n_buckets=n_buckets)
    # Rows in this key before the key's first value: the running count
    # restarts per key by subtracting the key's starting offset.
    per_key = counted.groupBy(key).agg(F.sum("_c").alias("_n"))
    starts = per_key.select(
        key,
        "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_start"
        ),
    )
    located = ranked.join(F.broadcast(starts), key).withColumns(
        {"_hi": F.col("_cum") - F.col("_start"), "_lo": F.col("_cum") - F.col("_start") - F.col("_c")}
    )
    # 1-based ranks of the middle values: (n+1)//2 and n//2 + 1.
    lower_rank = F.floor((F.col("_n") + 1) / 2)
    upper_rank = F.floor(F.col("_n") / 2) + 1
    picked = located.filter(
        ((F.col("_lo") < lower_rank) & (lower_rank <= F.col("_hi")))
        | ((F.col("_lo") < upper_rank) & (upper_rank <= F.col("_hi")))
    )
    holds_lower = (F.col("_lo") < lower_rank) & (lower_rank <= F.col("_hi"))
    holds_upper = (F.col("_lo") < upper_rank) & (upper_rank <= F.col("_hi"))
    return picked.groupBy(key).agg(
        (
            (F.max(F.when(holds_lower, F.col(value))).cast("double") + F.max(F.when(holds_upper, F.col(value))).cast("double"))
            / 2.0
        ).alias("median")
    )
