"""Row-wise vector math as Spark Column expressions.

All of these compile to plain arithmetic inside whole-stage code generation;
none of them needs a shuffle. Missing inputs are NULL (convert NaN first, see
``rarecast.sources.frames.nan_to_null``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_norm(components: Sequence) -> Column:
    """Euclidean length of a vector held in several columns; NULL if any part is NULL."""
    squares = [_col(c) * _col(c) for c in components]
    return F.sqrt(reduce(lambda a, b: a + b, squares))


def distance_to_point(components: Sequence, point: Sequence[float]) -> Column:
    """Distance from a vector held in columns to a fixed point."""
    diffs = [_col(c) - F.lit(float(p)) for c, p in zip(components, point, strict=True)]
    return vector_norm(diffs)


def pairwise_distance(a: Sequence, b: Sequence) -> Column:
    """Distance between two points given as column lists on the same row."""
    return vector_norm([_col(x) - _col(y) for x, y in zip(a, b, strict=True)])


def row_mean(columns: Sequence) -> Column:
    """Mean across columns skipping NULLs; NULL when every value is NULL."""
    cols = [_col(c) for c in columns]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0.0)) for c in cols])
    present = reduce(lambda a, b: a + b, [F.when(c.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)) for c in cols])
    return F.try_divide(total, present)


def nearest(columns: Sequence) -> Column:
    """Smallest of several values skipping NULLs; NULL when all are NULL."""
    cols = [_col(c) for c in columns]
    return cols[0] if len(cols) == 1 else F.least(*cols)


def nearest_distance(origin: Sequence, points: Sequence[Sequence]) -> Column:
    """Smallest distance from ``origin`` to any of ``points``; absent points are skipped."""
    return nearest([pairwise_distance(origin, p) for p in points])
