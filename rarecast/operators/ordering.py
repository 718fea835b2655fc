"""Running sums and ranks along a global order without a single-task window.

A window ordered over a whole table (or over one class holding 94% of it)
runs in one task. Instead each row carries a *bucket*: an integer that is
non-decreasing along the order, so a bucket is a contiguous stretch of it.

1. Totals per (group, bucket) are one hash aggregate; the table is small
   (groups x buckets rows).
2. Offsets are running totals over that small table.
3. The offsets are broadcast back, and a window partitioned by
   (group, bucket) adds the local running sum.

The result equals a global window's, and the work spreads over as many
tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets from the first hex digits of an md5 string: 16**4 = 65,536 by default.
HASH_BUCKET_DIGITS = 4
# With a known row count, about this many rows per hash bucket.
ROWS_PER_BUCKET = 100_000


def bucket_digits(rows: int, per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of the hash prefix giving about ``per_bucket`` rows per bucket (1 to 6)."""
    digits = 1
    while digits < 6 and rows / 16 ** digits > per_bucket:
        digits += 1
    return digits


def hash_order_key(seed: int, salt: str, key: str | Column) -> Column:
    """A seeded pseudo-random order key: md5 of ``seed:salt:key`` as hex text.

    The same seed and key give the same order under any partitioning. Use a
    different salt per operator so that two draws do not line up.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), k.cast("string")))


def hash_bucket(order_key: Column, digits: int = HASH_BUCKET_DIGITS) -> Column:
    """Bucket of an md5 hex key: its first ``digits`` hex digits as an integer.

    Equal-length lower-case hex sorts like the number it spells, so the
    bucket never decreases along the key's order.
    """
    return F.conv(F.substring(order_key, 1, digits), 16, 10).cast("int")


def running_sums(df: DataFrame, bucket: Column, order: Sequence[Column], values: dict[str, Column],
                 by: Sequence[str] = (), below: Column | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` along ``order`` within each ``by`` group.

    ``bucket`` must be non-decreasing along ``order``. The offset table has one
    row per group and bucket and is broadcast. With ``below``, rows of buckets
    that only start at this sum of the first value or later are dropped before
    any row is sorted.
    """
    by = list(by)
    tmp = df.withColumn("_bucket", bucket)
    for name, expr in values.items():
        tmp = tmp.withColumn(f"_v_{name}", expr)
    totals = tmp.groupBy(*by, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values]
    )
    # The offset table has one row per (group, bucket): bounded by construction.
    joined = tmp.join(F.broadcast(offsets), on=[*by, "_bucket"], how="inner")
    if below is not None:
        joined = joined.where(F.col(f"_o_{next(iter(values))}") < below)
    local = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in values:
        joined = joined.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(local))
    return joined.select(*df.columns, *[n for n in values if n not in df.columns])


def seeded_rank(df: DataFrame, key: str, seed: int, salt: str, by: Sequence[str] = (),
                rank_col: str = "rank", rows: int | None = None, most: Column | None = None) -> DataFrame:
    """Rank rows 1..n within each ``by`` group in a seeded pseudo-random order.

    The order is md5(seed:salt:key), then key. Ties of the hash are broken by
    the key, so a unique key gives a unique rank under any partitioning.
    ``rows`` (the largest group's size, when known) sets the number of hash
    buckets, so each window task gets about ``ROWS_PER_BUCKET`` rows; the
    ranks do not depend on it. With ``most``, rows that can't rank that high
    may be missing from the result.
    """
    digits = HASH_BUCKET_DIGITS if rows is None else bucket_digits(rows)
    h = hash_order_key(seed, salt, key)
    tmp = df.withColumn("_h", h)
    out = running_sums(tmp, hash_bucket(F.col("_h"), digits), [F.col("_h"), F.col(key)], {rank_col: F.lit(1)},
                       by=by, below=most)
    return out.select(*df.columns, rank_col)
