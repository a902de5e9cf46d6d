"""Pairwise similarity of users or items.

``axis='item'`` compares items by the users who rated them (the shared key is the user);
``axis='user'`` compares users by their items.  Only pairs that share at least one key are
produced, and each unordered pair once (``a < b``).  Each pair is measured within one task by
:mod:`footfall.operators.pairs`, so neither shared keys nor unfinished sums are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.pairs import Measure, Shared, compare

METHODS = ("pearson", "euclidean", "cosine", "tanimoto", "loglikelihood", "spearman", "cityblock")

# Methods whose value is never above one, rounding included.
_UP_TO_ONE = ("euclidean", "tanimoto")
# Relative size below which a sum of squared deviations counts as zero (a constant list).
_FLAT = 1e-12


def axis_columns(axis: str) -> tuple[str, str]:
    """(entity column, join-key column) for an axis."""
    if axis == "item":
        return "item_id", "user_id"
    if axis == "user":
        return "user_id", "item_id"
    raise ValueError(f"axis must be 'user' or 'item', not {axis!r}")


def profile_sizes(prefs: DataFrame, axis: str) -> DataFrame:
    """(entity, n): the number of keys each entity has."""
    entity, _ = axis_columns(axis)
    return prefs.groupBy(F.col(entity).alias("e")).agg(F.count(F.lit(1)).alias("n"))


def with_profile_sizes(pairs: DataFrame, prefs: DataFrame, axis: str) -> DataFrame:
    sizes = profile_sizes(prefs, axis)
    return (pairs.join(sizes.withColumnsRenamed({"e": "a", "n": "na"}), "a")
            .join(sizes.withColumnsRenamed({"e": "b", "n": "nb"}), "b"))


def correlation(k: np.ndarray, sx: np.ndarray, sy: np.ndarray, sxx: np.ndarray, syy: np.ndarray, sxy: np.ndarray) -> np.ma.MaskedArray:
    """Pearson correlation from sums, masked where either side is constant on the overlap."""
    vx, vy = sxx - sx * sx / k, syy - sy * sy / k
    flat = (vx <= _FLAT * sxx) | (vy <= _FLAT * syy) | (k < 2)
    return np.ma.array((sxy - sx * sy / k) / np.sqrt(np.where(flat, 1.0, vx * vy)), mask=flat)


def loglikelihood_ratio(k: np.ndarray, na: np.ndarray, nb: np.ndarray, t: int) -> np.ndarray:
    """Dunning's G2 on the 2x2 table (k, na-k, nb-k, T-na-nb+k)."""
    def term(x, row, col):
        some = x > 0
        return x * np.log(np.where(some, x, 1) * float(t) / np.where(some, row * col.astype(float), t))

    g2 = 2.0 * (term(k, na, nb) + term(na - k, na, t - nb) + term(nb - k, t - na, nb)
                + term(t - na - nb + k, t - na, t - nb))
    return np.maximum(g2, 0.0)


def measure(method: str, keys: int | None = None) -> Measure:
    """Similarity by ``method`` of pairs with shared keys; log-likelihood needs the number of all ``keys``."""
    def measured(pairs: Shared) -> dict[str, np.ndarray]:
        k, more = pairs.k, {}
        if method == "tanimoto":
            sim = k / (pairs.na + pairs.nb - k)
        elif method == "cityblock":
            sim = 1.0 / (1.0 + pairs.na + pairs.nb - 2 * k)
        elif method == "loglikelihood":
            more["g2"] = loglikelihood_ratio(k, pairs.na, pairs.nb, keys)
            sim = 1.0 - 1.0 / (1.0 + more["g2"])
        elif method == "euclidean":
            apart = pairs.x - pairs.y
            sim = 1.0 / (1.0 + np.sqrt(pairs.add(apart * apart) / k))
        else:
            x, y = pairs.x, pairs.y
            if method == "spearman":
                x, y = pairs.ranks(x), pairs.ranks(y)
            xx, yy, xy = pairs.add(x * x), pairs.add(y * y), pairs.add(x * y)
            if method == "cosine":
                den = np.sqrt(xx * yy)
                sim = np.ma.array(xy / np.where(den > 0, den, 1.0), mask=~(den > 0))
            else:
                sim = correlation(k, pairs.add(x), pairs.add(y), xx, yy, xy)
        return {"similarity": sim, "overlap": k} | more
    return measured


def _measured(prefs: DataFrame, method: str, axis: str, nearest: int | None = None) -> DataFrame:
    if method not in METHODS:
        raise ValueError(f"unknown similarity {method!r}; choose one of {METHODS}")
    entity, key = axis_columns(axis)
    keys, more = None, ""
    if method == "loglikelihood":
        keys, more = prefs.select(F.count_distinct(key)).first()[0], ", g2 double"
    return compare(prefs, entity, key, measure(method, keys), f"similarity double, overlap long{more}", nearest,
                   1.0 if method in _UP_TO_ONE else None)


def similarity(prefs: DataFrame, method: str, axis: str = "item", pairs: DataFrame | None = None) -> DataFrame:
    """(a, b, overlap, similarity) for every pair a < b with a shared key and a defined value.

    Log-likelihood similarity ``1 - 1/(1 + g2)`` comes with ``g2``, which still tells strong
    pairs apart where the similarity is close to one.  City-block similarity is positive even
    without a shared key; ``pairs`` (a, b) names such pairs to return as well.
    """
    if pairs is not None and method != "cityblock":
        raise ValueError(f"{method} similarity is undefined for pairs without a shared key")
    sims = _measured(prefs, method, axis)
    sims = sims.select("a", "b", "overlap", "similarity", *[c for c in sims.columns if c == "g2"])
    if pairs is None:
        return sims
    apart = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter(F.col("a") < F.col("b")).distinct()
    apart = with_profile_sizes(apart.join(sims, ["a", "b"], "left_anti"), prefs, axis)
    return sims.unionByName(apart.select("a", "b", F.lit(0).cast("bigint").alias("overlap"), (1.0 / (1.0 + F.col("na") + F.col("nb"))).alias("similarity")))


def nearest(prefs: DataFrame, method: str, n: int, axis: str = "user") -> DataFrame:
    """(a, b, overlap, similarity) in both directions, with the ``n`` most similar b of every a and few more."""
    return _measured(prefs, method, axis, n)


def symmetric(sims: DataFrame) -> DataFrame:
    """Both directions of each pair: (a, b, ...) and (b, a, ...), made in one pass over ``sims``."""
    rest = [c for c in sims.columns if c not in ("a", "b")]
    return sims.select(F.inline(F.array(F.struct("a", "b", *rest), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), *rest)))).select(*sims.columns)


def named(sims: DataFrame, axis: str) -> DataFrame:
    """Rename a, b to ``item_a``/``item_b`` or ``user_a``/``user_b``."""
    return sims.withColumnsRenamed({"a": f"{axis}_a", "b": f"{axis}_b"})
