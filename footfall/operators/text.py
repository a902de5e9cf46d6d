"""Dictionary tokenising, term counts and naive Bayes classification.

Text is cut into maximal runs of Han characters and of other letters and digits.  Other runs
become one lower-cased token.  Inside a Han run every substring that is a dictionary word is a
token; each maximal stretch that no word covers contributes its consecutive character pairs
(or the lone character).  Tokens keep text order (start position, shorter first) and noise
entries are dropped.

The dictionary has a fixed size, so every task gets a copy and a document is tokenised where
it is read, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

NOISE_ROLES = ("x-noise-word", "x-noise-charactor")
_RUNS = regex.compile(r"(\p{Han}+)|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)
_FREE = regex.compile(rb"\x00+")
#: Characters of text whose tokens a task holds at a time.
CHARACTERS = 1 << 20


def segment(text: str | None, words: frozenset[str], lengths: list[int]) -> Iterator[str]:
    """Tokens of one text, noise included; ``lengths`` are the word lengths to try."""
    for run in _RUNS.finditer(text or ""):
        if not run[1]:
            yield run[0].lower()
            continue
        han, covered = run[0], bytearray(len(run[0]))
        found = [(i, n, han[i:i + n]) for i in range(len(han)) for n in lengths if i + n <= len(han) and han[i:i + n] in words]
        for i, n, _ in found:
            covered[i:i + n] = b"\x01" * n
        for free in _FREE.finditer(covered):
            a, b = free.span()
            found += [(a, 1, han[a])] if b == a + 1 else [(i, 2, han[i:i + 2]) for i in range(a, b - 1)]
        yield from (token for *_, token in sorted(found))


def tokenized(batches: Iterator[pa.RecordBatch], words: frozenset[str], noise: frozenset[str], lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """Batches with tokens in place of texts, each as soon as CHARACTERS of text are cut: tokens take many times a text's memory."""
    for batch in batches:
        tokens, size, start = [], 0, 0
        for end, text in enumerate(batch.column("text").to_pylist(), 1):
            tokens.append([t for t in segment(text, words, lengths) if t not in noise])
            size += len(text or "")
            if size >= CHARACTERS or end == len(batch):
                part = batch.slice(start, end - start)
                columns = [part.column("doc_id"), part.column("key"), pa.array(tokens, pa.list_(pa.string())), part.column("failed")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "tokens", "failed"])
                tokens, size, start = [], 0, end


def tokenize(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(doc_id, key, tokens, failed) for documents (doc_id, key, text, failed).

    ``lexicon`` is a cleaned (word, role) table: role ``vocabulary`` supplies words and the
    noise roles supply entries to drop.
    """
    entries = lexicon.filter(F.col("role").isin("vocabulary", *NOISE_ROLES)).distinct().collect()
    words = frozenset(r.word for r in entries if r.role == "vocabulary")
    noise = frozenset(r.word for r in entries if r.role != "vocabulary")
    lengths = sorted(set(map(len, words)))

    fields = [docs.schema["doc_id"], docs.schema["key"], StructField("tokens", ArrayType(StringType())), docs.schema["failed"]]
    return docs.select("doc_id", "key", "text", "failed").mapInArrow(lambda batches: tokenized(batches, words, noise, lengths), StructType(fields))


def term_counts(tokens: DataFrame, gram_size: int = 1) -> DataFrame:
    """(doc_id, term, tf): word n-grams of lengths 1..``gram_size`` and their counts."""
    grams = None
    for g in range(1, gram_size + 1):
        if g == 1:
            expr = F.col("tokens")
        else:
            expr = F.transform(F.sequence(F.lit(1), F.greatest(F.size("tokens") - g + 1, F.lit(0))),
                               lambda i: F.array_join(F.slice("tokens", i, g), " "))
            expr = F.when(F.size("tokens") >= g, expr).otherwise(F.array().cast("array<string>"))
        part = tokens.select("doc_id", F.explode(expr).alias("term"))
        grams = part if grams is None else grams.unionByName(part)
    return grams.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def keywords(counts: DataFrame, documents: int, n: int = 10) -> DataFrame:
    """(doc_id, rank, term, weight): the ``n`` terms that set each document most apart from the rest.

    ``counts`` (doc_id, term, tf) is read twice.  A term in ``df`` of all ``documents`` weighs ``tf * ln(documents / df)``;
    terms that all of them have don't count.  Weights equal to 9 decimals tie and go to the smaller term.
    """
    spread_of = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).filter(F.col("df") < documents)
    weighed = counts.join(spread_of, "term").select("doc_id", "term", (F.col("tf") * F.ln(F.lit(float(documents)) / F.col("df"))).alias("weight"))
    best = Window.partitionBy("doc_id").orderBy(F.desc(F.round("weight", 9)), "term")
    return weighed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select("doc_id", "rank", "term", "weight")


#: Term counts of a naive Bayes model that is sent to every executor, some hundred megabytes at most.
BROADCAST_TERMS = 2_000_000


class BayesModel:
    """Naive Bayes counts as tables: ``terms`` (label, term, n), ``totals`` (label, n) and the
    vocabulary size ``V`` as a one-row table ``vocabulary`` (v)."""

    def __init__(self, terms: DataFrame):
        self.terms = terms
        self.totals = terms.groupBy("label").agg(F.sum("n").alias("n"))
        self.vocabulary = terms.select(F.count_distinct("term").alias("v"))

    def save(self, path: str) -> None:
        """Write the model; totals and vocabulary are derived from the stored terms, so texts are read once."""
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        stored = BayesModel.load(self.terms.sparkSession, path)
        stored.totals.write.mode("overwrite").parquet(f"{path}/totals")
        stored.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark, path: str) -> "BayesModel":
        return cls(spark.read.parquet(f"{path}/terms"))


def train_bayes(features: DataFrame, labels: DataFrame) -> BayesModel:
    """Counts ``n(c, t)`` from (doc_id, term, tf) and (doc_id, label); a document with two
    labels trains both, repeated label rows count once."""
    lab = labels.filter(F.col("label").isNotNull()).select("doc_id", "label").distinct()
    terms = (features.join(lab, "doc_id").groupBy("label", "term")
             .agg(F.sum("tf").cast("bigint").alias("n")).filter(F.col("n") >= 1))
    return BayesModel(terms)


def classify_bayes(features: DataFrame, docs: DataFrame, model: BayesModel, complement: bool = False,
                   default: str = "unknown", alpha: float = 1.0) -> DataFrame:
    """(doc_id, key, label) for every document in ``docs`` (doc_id, key).

    Multinomial: the label maximising ``sum tf * ln((n(c,t) + a) / (n(c) + a V))``.
    Complement: the label minimising ``sum tf * ln((n(not c,t) + a) / (n(not c) + a V))``.
    Only terms known to the model count; ties go to the smaller label; a document with no
    known term gets ``default``.  A model of up to BROADCAST_TERMS counts is sent to every
    executor once, as one vector of weights per term, and documents are classified where they
    are read; a larger one is joined by term.
    """
    totals, v = sorted(model.totals.select("label", "n").collect()), model.vocabulary.first()[0]
    if not totals:
        return docs.select("doc_id", "key", F.lit(default).alias("label"))
    grand = sum(n for _, n in totals)
    per_term = model.terms.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("by_label"), F.sum("n").alias("n_t"))

    def weight(label: str, n: int) -> Column:
        n_ct = F.coalesce(F.col("by_label")[label], F.lit(0)).cast("double")
        if complement:
            return F.ln(F.col("n_t") - n_ct + alpha) - math.log(grand - n + alpha * v)
        return F.ln(n_ct + alpha) - math.log(n + alpha * v)

    weights = per_term.select("term", F.array(*[F.struct(F.lit(label).alias("label"), weight(label, n).alias("w")) for label, n in totals]).alias("weights"))
    if model.terms.count() <= BROADCAST_TERMS:
        weights = F.broadcast(weights)
    rows = features.join(weights, "term").select("doc_id", "tf", F.inline("weights"))
    scores = rows.groupBy("doc_id", "label").agg(F.sum(F.col("tf") * F.col("w")).alias("score"))
    order = F.struct(F.col("score"), F.col("label")) if complement else F.struct(-F.col("score"), F.col("label"))
    best = scores.groupBy("doc_id").agg(F.min_by("label", order).alias("label"))
    return (docs.select("doc_id", "key").join(best, "doc_id", "left")
            .select("doc_id", "key", F.coalesce("label", F.lit(default)).alias("label")))


def category_profiles(classified: DataFrame) -> DataFrame:
    """(key, label, docs): documents per directory key and label."""
    return classified.groupBy("key", "label").agg(F.count(F.lit(1)).alias("docs"))
