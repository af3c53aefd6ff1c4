"""Reproducible per-row randomness that does not depend on partitioning.

``rand(seed)`` changes with how rows are split into partitions.  Here a
draw is a hash of (seed, field name, row key): the same row always gets the
same value, on any cluster layout, and different fields are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 53


def uniform(seed: int, field: str, *keys: Column) -> Column:
    """A uniform double in (0, 1) keyed on ``keys``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(field), *keys)
    return (F.pmod(h, F.lit(1 << _BITS)).cast("double") + 0.5) / float(1 << _BITS)


def uniform_int(seed: int, field: str, low: int, high: int, *keys: Column) -> Column:
    """A uniform integer in [low, high]."""
    span = high - low + 1
    return (F.floor(uniform(seed, field, *keys) * span) + low).cast("int")


def weighted_choice(u: Column, values: list, weights: list | None = None) -> Column:
    """The first value whose cumulative weight reaches ``u * total``.

    Weights default to equal and need not sum to 1.
    """
    weights = [1.0] * len(values) if weights is None else [float(w) for w in weights]
    total = sum(weights)
    expr = None
    acc = 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        acc += w
        cond = u * total < acc
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def standard_normal(seed: int, field: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, field + ":1", *keys)
    u2 = uniform(seed, field + ":2", *keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * 3.141592653589793 * u2)
