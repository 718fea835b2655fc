"""Small column expressions shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def number_array(values: list) -> Column:
    """A constant array of doubles, folded into one literal when the query is planned."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def draw_keys(df: DataFrame, key: str, n: int, draw: Column | None = None) -> DataFrame:
    """The ``n`` keys with the smallest draw, by default their hash; few enough to go to every task."""
    order = draw if draw is not None else F.xxhash64(F.lit("sample"), key)
    keys = df.where(F.col(key).isNotNull()).select(key, order.alias("draw")).orderBy("draw", key).limit(n)
    return F.broadcast(keys.select(key).distinct())
