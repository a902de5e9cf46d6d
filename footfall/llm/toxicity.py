"""Toxicity of whole texts by the votes of their nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors.  Their terms are words and beginnings of
words, so that insults are also found in forms not seen before; of all terms those count that mark
toxic examples.  Examples lie in blocks, and an inverted index knows the greatest weight of every
term in every block.  From these follows how near a block's examples can be at most, and blocks are
searched from the most promising one on, until no other can hold a nearer example.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.samples import labelled_texts
from footfall.session import stored

#: About so many labelled documents are learned from at most, but so many of each label if it has them.
SAMPLE_DOCUMENTS, SAMPLE_OF_LABEL = 6000, 2000
#: Terms that mark toxic examples, how sure a mark has to be (a log-likelihood ratio), and toxic examples that must have it.
VOCABULARY, LEAST_RATIO, LEAST_EXAMPLES = 4096, 20.0, 4
SHORTEST, LONGEST = 4, 8
NEIGHBOURS, BLOCK_EXAMPLES = 15, 64
TOXIC_SCORE = 0.5
CACHED_WORDS = 1 << 17

_WORD = re.compile(r"[^\W_]+")


def word_terms(word: str) -> list[str]:
    """The word as a whole, marked by a blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1))]


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Vocabulary:
    """Numbers the known terms of texts; most words have none, as their first letters tell."""

    def __init__(self, terms: list[str]):
        self.terms, places = terms, {t: i for i, t in enumerate(terms)}
        self._heads = {t.rstrip()[:SHORTEST] for t in terms}
        self._places = lru_cache(maxsize=CACHED_WORDS)(lambda word: tuple(places[t] for t in word_terms(word) if t in places))

    def __reduce__(self):
        return Vocabulary, (self.terms,)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of the whole text in ascending order, and how often each occurs."""
        heads, found = self._heads, Counter()
        for word in [w for w in _words(text) if w[:SHORTEST] in heads]:
            found.update(self._places(word))
        ids = np.array(sorted(found), np.int64)
        return ids, np.array([found[i] for i in ids.tolist()], np.float64)


class ExampleIndex:
    """An inverted index over unit vectors, with the greatest weight of each term in each block of them."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        # examples with the same strongest term lie together, which keeps bounds low elsewhere
        strongest = [(ids[w.argmax()] if len(ids) else size, i) for i, (ids, w) in enumerate(vectors)]
        self.order = np.array([i for _, i in sorted(strongest)], np.int64)
        rows = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        terms, weights = (np.concatenate([np.empty(0), *(vectors[i][part] for i in self.order)]) for part in (0, 1))
        by_term = np.lexsort((rows, terms))
        self.rows, self.weights, terms = rows[by_term], weights[by_term], terms[by_term].astype(np.int64)
        blocks = max(1, -(-len(vectors) // BLOCK_EXAMPLES))
        place = terms * blocks + self.rows // BLOCK_EXAMPLES
        self.starts = np.searchsorted(place, np.arange(size * blocks + 1))
        self.peak = np.zeros(size * blocks)
        np.maximum.at(self.peak, place, self.weights)
        self.peak = self.peak.reshape(size, blocks)

    def nearest(self, ids: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of greatest cosine above 0, fewer if there aren't as many, and their cosines.

        Ties go to the example that comes first in the index; ``without`` names one to leave out.
        """
        bound = weights @ self.peak[ids]
        best_first = np.argsort(-bound, kind="stable")
        score, blocks = np.zeros(len(self.order)), self.peak.shape[1]
        at, step, least = 0, 8, 0.0
        while at < blocks and bound[best_first[at]] > 0 and bound[best_first[at]] >= least * (1 - 1e-9):
            place = (ids[:, None] * blocks + best_first[at:at + step]).ravel()
            start, length = self.starts[place], self.starts[place + 1] - self.starts[place]
            posting = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
            asked = np.repeat(np.repeat(weights, min(step, blocks - at)), length)
            score += np.bincount(self.rows[posting], asked * self.weights[posting], minlength=len(score))
            if without >= 0:
                score[self.order == without] = 0
            if len(score) > k:
                least = np.partition(score, -k)[-k]
            at, step = at + step, 2 * step
        found = np.flatnonzero(score)
        found = found[np.lexsort((found, -score[found]))[:k]]
        return self.order[found], score[found]


class ToxicityModel:
    """Labelled examples and how to read their votes."""

    def __init__(self, vocabulary: Vocabulary, rarity: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, names: list):
        self.vocabulary, self.rarity, self.labels, self.names = vocabulary, rarity, labels, names
        vectors = [self.vector(*e) for e in examples]
        self.index = ExampleIndex(vectors, len(rarity))
        bare = np.array([not len(ids) for ids, _ in vectors], bool)
        #: Texts without known terms are like the examples without any.
        self.bare = float(labels[bare].mean()) if bare.any() else float(labels.mean()) if len(labels) else 0.0
        votes = np.array([self.vote(*v, without=i)[0] for i, v in enumerate(vectors)])
        self.slope, self.base = _calibrate(votes, labels)

    def vector(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit TF-IDF vector of counted terms."""
        weights = (1 + np.log(counts)) * self.rarity[ids]
        return ids, weights / max(np.sqrt((weights**2).sum()), 1e-300)

    def vote(self, ids: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The toxic share of the nearest examples' votes, nearer ones having more, with these examples and their cosines."""
        found, cosine = self.index.nearest(ids, weights, NEIGHBOURS, without) if len(ids) else (np.empty(0, np.int64), np.empty(0))
        if not len(found):
            return self.bare, found, cosine
        say = 1 / (1.1 - np.minimum(cosine, 1))
        return float((say * self.labels[found]).sum() / say.sum()), found, cosine

    def score(self, text: str | None) -> tuple[float, list[tuple]]:
        """Probability that a text is toxic, and the toxic examples that speak for it with their cosines."""
        vote, found, cosine = self.vote(*self.vector(*self.vocabulary.count(text)))
        return float(_logistic(self.slope * vote + self.base)), [(self.names[i], float(c)) for i, c in zip(found, cosine) if self.labels[i]]


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve from votes to probabilities, by Newton's method with a weak pull to 0."""
    x, at = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
    for _ in range(50):
        p = _logistic(x @ at)
        at -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - labels) + 0.1 * at)
    return float(at[0]), float(at[1])


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from a sample of about ``most`` labelled documents; term frequencies come from all of ``docs``.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 label; rows with a null in either are
    left out, and a repeated doc_id counts once.  Without labels every text scores one half, and
    without toxic ones every text scores low.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text"):
                held.update({t for word in set(_words(text.as_py())) for t in word_terms(word)})
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["term", "n"])

    sample = stored(labelled_texts(docs, labels.withColumn("label", F.col("label").cast("double")), most, SAMPLE_OF_LABEL), "toxicity-sample")
    toxic = sample.filter("label = 1")
    often = toxic.select("text").mapInArrow(marks, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_EXAMPLES)
    vocabulary = Vocabulary(sorted(r.term for r in often.collect()))
    ratio = _association(*document_counts(toxic, vocabulary), *document_counts(sample, vocabulary))
    strongest = np.argsort(-ratio, kind="stable")[:VOCABULARY]
    vocabulary = Vocabulary([vocabulary.terms[i] for i in strongest if ratio[i] >= LEAST_RATIO])
    held, total = document_counts(docs, vocabulary)
    rarity = np.log((total + 1) / (held + 0.5))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.count(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *(pa.array([f[i] for f in found], pa.list_(t)) for i, t in enumerate((pa.int64(), pa.float64())))],
                                             ["doc_id", "label", "terms", "counts"])

    key = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(count, f"doc_id {key}, label double, terms array<long>, counts array<double>").collect())
    return ToxicityModel(vocabulary, rarity, [(np.array(r.terms, np.int64), np.array(r.counts)) for r in rows], np.array([r.label for r in rows]), [r.doc_id for r in rows])


def _association(marked: np.ndarray, toxic: int, held: np.ndarray, total: int) -> np.ndarray:
    """The log-likelihood ratio of terms that toxic examples have more often than others, 0 for the rest."""
    table = np.stack([marked, held - marked, toxic - marked, total - toxic - held + marked])
    by_chance = np.stack([held * toxic, held * (total - toxic), (total - held) * toxic, (total - held) * (total - toxic)]) / max(1, total)
    ratio = 2 * (table * np.log(np.maximum(table, 1e-300) / np.maximum(by_chance, 1e-300))).sum(axis=0)
    return np.where(marked > by_chance[0], ratio, 0)


def document_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """How many documents hold each vocabulary term, and how many documents there are."""
    size = len(vocabulary.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 1, np.int64)  # the last number counts documents
        for batch in batches:
            for text in batch.column("text"):
                held[vocabulary.count(text.as_py())[0]] += 1
            held[size] += len(batch)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

    held = np.zeros(size + 1)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[term] = n
    return held[:size], int(held[size])


def score(docs: DataFrame, model: ToxicityModel, into: str = "score", evidence: str = "evidence") -> DataFrame:
    """Add each whole text's probability of being toxic and the toxic examples near it, the nearest first.

    They take the place of columns of those names.  A null text counts as empty, and texts without a
    known term score like examples without any.  Rows, repeats and other columns stay.
    """
    kept = docs.drop(into, evidence)
    names = [*kept.columns, into, evidence]
    key = "string" if any(isinstance(n, str) for n in model.names) else "long"
    near = pa.list_(pa.struct([("doc_id", pa.string() if key == "string" else pa.int64()), ("cosine", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample and the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(t.as_py()) for t in batch.column("text")]
            close = pa.array([[{"doc_id": d, "cosine": c} for d, c in near_by] for _, near_by in found], near)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s for s, _ in found], pa.float64()), close], names)

    added = StructType.fromDDL(f"`{into}` double, `{evidence}` array<struct<doc_id: {key}, cosine: double>>")
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))
