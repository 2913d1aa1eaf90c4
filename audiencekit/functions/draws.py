"""Keyed random draws.

A draw is a pure function of (seed, tag, row key): the 64-bit xxhash of those
values, of which the top 53 bits give a uniform double in (0, 1).  Because no
draw depends on partition order or a task's position, a plan gives the same
rows under any partitioning, after task retries and after executor loss, which
``rand(seed)`` does not promise.  Each call site passes its own tag so that
draws on the same row are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """Uniform double in the open interval (0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, tag: str, *keys: Column | str) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, tag + ":n1", *keys)
    u2 = uniform(seed, tag + ":n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_int(u: Column, lo: int | Column, hi: int | Column) -> Column:
    """Integer uniform in [lo, hi] (inclusive) from a uniform u in (0, 1)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("long")


def uniform_real(u: Column, lo: float | Column, hi: float | Column) -> Column:
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return lo_c + u * (hi_c - lo_c)


def bounded_normal_int(z: Column, mean: float, sd: float, lo: int, hi: int) -> Column:
    """Normal value rounded to the nearest integer and clamped into [lo, hi]."""
    x = F.floor(F.lit(float(mean)) + F.lit(float(sd)) * z + F.lit(0.5))
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi)).cast("int")


def normalise_weights(weights: dict[str, float]) -> tuple[list[str], list[float]]:
    labels = list(weights)
    total = float(sum(weights.values()))
    if total <= 0:
        raise ValueError("weights must have a positive sum")
    return labels, [weights[k] / total for k in labels]


def weighted_choice(u: Column, weights: dict[str, float] | Sequence[tuple[str, float]]) -> Column:
    """Label whose cumulative band holds u; probability weight / sum of weights.

    One uniform against cumulative bounds in a flat CASE, so each label gets
    exactly its share (a fresh draw per branch would not).
    """
    if not isinstance(weights, dict):
        weights = dict(weights)
    labels, probs = normalise_weights(weights)
    expr = None
    acc = 0.0
    for label, p in zip(labels[:-1], probs[:-1]):
        acc += p
        expr = (F.when(u < F.lit(acc), F.lit(label)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(label)))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def weighted_lookup(df: DataFrame, u: Column, weights: dict[str, float], name: str) -> DataFrame:
    """``df`` with a weighted label in column ``name``, for any number of labels.

    (0, 1) is cut into as many equal slots as there are labels, and a label's
    band is listed under every slot that it touches, at most twice as many
    rows as labels.  So each row finds its band by joining on its slot.
    """
    labels, probs = normalise_weights(weights)
    n, low, rows = len(labels), 0.0, []
    for k, (label, share) in enumerate(zip(labels, probs), start=1):
        high = 1.0 if k == n else low + share
        rows += [(slot, low, high, label) for slot in range(int(low * n), min(n - 1, int(high * n)) + 1)]
        low = high
    bands = df.sparkSession.createDataFrame(rows, f"_slot int, _low double, _high double, `{name}` string")
    drawn = df.withColumn("_u", u).withColumn("_slot", F.floor(F.col("_u") * n).cast("int"))
    return drawn.join(bands, "_slot").where("_u >= _low AND _u < _high").drop("_u", "_slot", "_low", "_high")


def weighted_index(u: Column, probs: Sequence[float]) -> Column:
    """0-based index of the cumulative band of ``probs`` holding u."""
    total = float(sum(probs))
    expr = None
    acc = 0.0
    for i, p in enumerate(probs[:-1]):
        acc += p / total
        expr = F.when(u < F.lit(acc), F.lit(i)) if expr is None else expr.when(u < F.lit(acc), F.lit(i))
    last = F.lit(len(probs) - 1)
    return last if expr is None else expr.otherwise(last)
