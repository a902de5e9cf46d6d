"""Quality of whole texts by attention over their passages.

A document's label says nothing about which passage earned it.  So every passage is encoded on
its own, gated attention weighs the passages, and the weighted sum is scored; all weights are
learned together from document labels alone (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from footfall.llm.columns import free_name
from footfall.llm.samples import labelled_texts
from footfall.session import stored

#: Labelled documents to learn from, and about how many bytes of text they may have together.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 6000, 100_000_000
PASSAGE_BYTES = 1000
KEEP_SCORE = 0.3
HIDDEN, ATTENTION, STEPS, BATCH, RATE = 32, 16, 2000, 32, 0.004
PASSAGES_AT_ONCE = 4096

#: Kinds of bytes: pairs of neighbours tell prose from lists, markup, shouting and noise.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".", b",;:", b"|\t", b"-_/\\", b"\"'`", b"()[]{}<>", b"!?", b"#$%&*+=@^~"]
_KIND = np.full(256, 13, np.int64)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars)] = _i
_KIND[0x80:0xC0], _KIND[0xC0:] = 14, 15
PAIRS = 256
FEATURES = PAIRS + 5


def encode_passages(text: str | None) -> np.ndarray:
    """A row of features for each passage of the whole text; an empty text is one empty passage."""
    raw = (text or "").encode("utf-8", "replace")
    count = max(1, -(-len(raw) // PASSAGE_BYTES))
    ends = np.arange(count + 1) * len(raw) // count
    rows = np.zeros((count, FEATURES), np.float32)
    if len(raw) > 1:
        kind = _KIND[np.frombuffer(raw, np.uint8)]
        place = np.repeat(np.arange(count), np.diff(ends))[1:]
        pairs = np.bincount(place * PAIRS + kind[:-1] * 16 + kind[1:], minlength=count * PAIRS).reshape(count, PAIRS)
        rows[:, :PAIRS] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    for row, a, b in zip(rows, ends, ends[1:]):
        words = raw[a:b].split()
        if words:
            n, distinct = len(words), len(set(words))
            row[PAIRS:] = 1, distinct / n, sum(x == y for x, y in zip(words, words[1:])) / n, min(1, (b - a) / n / 20), np.log1p(n) / 6
    return rows


class AttentionModel:
    """Gated attention over encoded passages with a logistic output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All values on the way to the scores of documents whose passages begin at ``starts``."""
        w, bag = self.weights, np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        hidden = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(hidden @ w["value"]), _logistic(hidden @ w["gate"])
        weight = (value * gate) @ w["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[bag])
        weight /= np.add.reduceat(weight, starts)[bag]
        whole = np.add.reduceat(weight[:, None] * hidden, starts)
        return {"bag": bag, "hidden": hidden, "value": value, "gate": gate, "weight": weight, "whole": whole,
                "score": _logistic(whole @ w["out"] + w["out_0"])}

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of the good label for each document's encoded passages."""
        return self.forward(np.concatenate(documents), _starts(documents))["score"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self.forward(x, starts)
        bag, hidden, value, gate, weight = (f[k] for k in ("bag", "hidden", "value", "gate", "weight"))
        error = (f["score"] - label) / len(label)
        whole = (error[:, None] * w["out"])[bag]
        pull = (hidden * whole).sum(axis=1)
        weighed = weight * (pull - np.add.reduceat(weight * pull, starts)[bag])
        mixed = weighed[:, None] * w["weigh"]
        d_value, d_gate = mixed * gate * (1 - value**2), mixed * value * gate * (1 - gate)
        d_hidden = (weight[:, None] * whole + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - hidden**2)
        return {"encode": x.T @ d_hidden, "encode_0": d_hidden.sum(axis=0), "value": hidden.T @ d_value, "gate": hidden.T @ d_gate,
                "weigh": (value * gate).T @ weighed, "out": f["whole"].T @ error, "out_0": error.sum()}


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Learn from encoded documents and 0/1 labels by Adam; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION,), "out": (HIDDEN,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()} | {"encode_0": np.zeros(HIDDEN), "out_0": np.zeros(())}
    model, step = AttentionModel(weights), 0
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    while documents and step < STEPS:
        order = rng.permutation(len(documents))
        for at in range(0, len(order), BATCH):
            batch = [documents[i] for i in order[at:at + BATCH]]
            step += 1
            rate = RATE * max(0.0, 1 - step / STEPS)
            for k, g in model.gradients(np.concatenate(batch), _starts(batch), labels[order[at:at + BATCH]]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit on all passages of about ``most`` labelled documents, or fewer if these are so long that
    they exceed SAMPLE_BYTES together.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 label; nulls are left out.
    Without any labelled row every text scores near one half.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [encode_passages(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label").cast(pa.float64()), pa.array([x.tobytes() for x in rows], pa.binary())],
                                             ["id", "label", "passages"])

    texts = stored(labelled_texts(docs, labels, most), "quality-sample")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > SAMPLE_BYTES:
        texts = labelled_texts(docs, labels, max(1, most * SAMPLE_BYTES // size))
    sample = texts.mapInArrow(run, "id string, label double, passages binary").collect()
    sample.sort()
    return fit([np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in sample], np.array([r.label for r in sample]))


def score(docs: DataFrame, model: AttentionModel, into: str = "score") -> DataFrame:
    """Add the quality of every row's whole text, from 0 to 1, in place of a column of that name.

    Null and empty texts are scored as one empty passage.  Rows, repeats and other columns stay.
    """
    kept = docs.drop(into)
    names = [*kept.columns, into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, passages = [np.empty(0)], [], 0
            for text in batch.column("text"):
                waiting.append(encode_passages(text.as_py()))
                passages += len(waiting[-1])
                if passages >= PASSAGES_AT_ONCE:
                    found.append(model.scores(waiting))
                    waiting, passages = [], 0
            if waiting:
                found.append(model.scores(waiting))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found), pa.float64())], names)

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(into, DoubleType())]))


def keep_good(docs: DataFrame, model: AttentionModel, least: float = KEEP_SCORE) -> DataFrame:
    """The rows whose text scores ``least`` or more, columns unchanged."""
    name = free_name(docs, "quality_score")
    return score(docs, model, name).filter(F.col(name) >= least).drop(name)


def _starts(documents: list[np.ndarray]) -> np.ndarray:
    return np.r_[0, np.cumsum([len(d) for d in documents[:-1]])].astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
