"""Array and scoring expressions over ``array<double>`` feature vectors.

All of these are built from Spark SQL higher-order functions, so they run in
the JVM next to the scan instead of shipping rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def all_finite(arr: str | Column) -> Column:
    """True when every element is finite; null for a null array."""
    return F.forall(_c(arr), is_finite)


def with_bias(features: str | Column, bias: str | Column | float) -> Column:
    """The design vector: features followed by the constant bias feature."""
    b = bias if isinstance(bias, Column) else F.lit(float(bias))
    return F.concat(_c(features), F.array(b.cast("double")))


def dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element-wise products; null when the lengths differ."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v
    )


def l2_norm(a: str | Column) -> Column:
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, v: acc + v * v))


def distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean norm of a - b; null when the lengths differ."""
    diffsq = F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diffsq, F.lit(0.0), lambda acc, v: acc + v))


def sigmoid(z: str | Column) -> Column:
    """1 / (1 + e^-z). A very negative z gives 0.0, z = 0 gives exactly 0.5."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(z)))


def decision(probability: str | Column, strict: str | Column | bool = False) -> Column:
    """Class 1 at probability >= 0.5 (> 0.5 when strict); NaN or null gives 0."""
    p = _c(probability)
    s = strict if isinstance(strict, Column) else F.lit(bool(strict))
    positive = F.when(s, p > F.lit(0.5)).otherwise(p >= F.lit(0.5))
    return F.when(p.isNull() | F.isnan(p), F.lit(0)).when(positive, F.lit(1)).otherwise(F.lit(0))
