"""Bounded samples of labelled documents to learn from, and folds to keep some apart."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """CRC-32 of a key's text, modulo ``folds``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, least: int = 1) -> DataFrame:
    """Texts and labels of about ``most`` documents, picked by a hash of their doc_id.

    Every label has its share of them, but about ``least`` documents if that is more, or all it
    has.  ``labels`` has doc_id and label; rows with a null in either are left out.  A repeated
    doc_id counts once, with the first of its labels and texts in sort order.  Labels are
    thinned before the join, so what is broadcast has a fixed bound for each label.
    """
    labels = labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    rows = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = sum(rows.values())
    if total > most:
        # of every so many hashes one is taken; labels that are missing here are taken whole
        parts = {label: n / max(least, most * n / total) for label, n in rows.items() if n > least}
        every = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in parts.items()))[F.col("label")] if parts else F.lit(1.0)
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * F.coalesce(every, F.lit(1.0)) < float(1 << 40))
    found = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")
