"""Vector checks and similarity scores as Spark Columns.

Scores are computed in double precision with higher-order array functions,
so they run in the JVM next to the scan:

* cosine = dot / (|a| |b|), 0 when either norm is 0
* dot = sum of products
* euclidean = square root of the summed squared differences
* manhattan = sum of absolute differences

Higher is better for cosine and dot, lower for the two distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("cosine", "dot", "euclidean", "manhattan")  # canonical metric names
SIMILARITIES = ("cosine", "dot")  # metrics where a higher score is better


def canonical_metric(distance: Column) -> Column:
    """Canonical metric for a stored distance name; null when it is unknown.

    Names ignore case and surrounding white space, ``euclid`` is an alias of
    ``euclidean``, and a missing name means cosine.
    """
    d = F.lower(F.trim(distance))
    return (F.when(distance.isNull(), F.lit("cosine"))
            .when(d.isin("cosine", "dot", "manhattan"), d)
            .when(d.isin("euclid", "euclidean"), F.lit("euclidean")))


def all_finite(v: Column) -> Column:
    """True when every element is a finite number (no null, NaN or infinity)."""
    return F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))  # NaN is the largest number


def vector_problem(v: Column, dimension: Column | None = None) -> Column:
    """First problem of a vector: MISSING, EMPTY, NOT_FINITE, DIMENSION, or null."""
    c = (F.when(v.isNull(), F.lit("MISSING"))
         .when(F.size(v) == 0, F.lit("EMPTY"))
         .when(~all_finite(v), F.lit("NOT_FINITE")))
    if dimension is not None:
        c = c.when(dimension.isNotNull() & (F.size(v) != dimension), F.lit("DIMENSION"))
    return c


def refusal(v: Column, dimension: Column) -> Column:
    """Why a write's vector is refused, or null: missing, then of the wrong size, then not finite."""
    return (F.when(v.isNull() | (F.size(v) == 0), F.lit("VECTOR_MISSING"))
            .when(F.size(v) != dimension, F.lit("VECTOR_DIMENSION"))
            .when(~all_finite(v), F.lit("VECTOR_NOT_FINITE")))


def as_double(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))


def norm(a: Column) -> Column:
    return F.sqrt(_sum(F.transform(a, lambda x: x.cast("double") * x.cast("double"))))


def cosine(a: Column, b: Column) -> Column:
    d = dot(a, b)
    n = norm(a) * norm(b)
    return F.when(n == 0, F.lit(0.0)).otherwise(d / n)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(_sum(F.zip_with(
        a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))))


def manhattan(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double"))))


def score(metric: Column, a: Column, b: Column) -> Column:
    """Score of ``a`` against ``b`` under a per-row canonical metric name."""
    return (F.when(metric == "cosine", cosine(a, b))
            .when(metric == "dot", dot(a, b))
            .when(metric == "euclidean", euclidean(a, b))
            .when(metric == "manhattan", manhattan(a, b)))


def rank_value(metric: Column, s: Column) -> Column:
    """A value to sort ascending so that the best hit comes first under any metric."""
    return F.when(metric.isin(*SIMILARITIES), -s).otherwise(s)
