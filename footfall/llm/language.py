"""Language of whole texts from averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from footfall.llm.samples import labelled_texts

SAMPLE_DOCUMENTS = 4000
#: Documents to learn a language from, if it has so many, however rare it is.
LANGUAGE_DOCUMENTS = 100
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 14
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.3
#: Part of the sample that sets the temperature and the rejection threshold instead of the weights.
CALIBRATION = 0.2
PRECISION = 0.99
UNKNOWN = "und"
CHUNK = 1 << 22

#: Bytes of words as they are, in lower case; all others part words.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 32
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the hashed 2- to 4-byte subwords of the whole text, and each one's share of them."""
    raw = f" {text or ''} ".lower().encode("utf-8", "replace")
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(raw), CHUNK):  # very long texts need no more memory than one chunk
        codes = _LETTER[np.frombuffer(raw[at:at + CHUNK + max(SUBWORD_BYTES) - 1], np.uint8)]  # with subwords that begin in it
        value, hashed = codes, []
        for size in range(2, max(SUBWORD_BYTES) + 1):
            value = value[:-1] * np.uint32(257) + codes[size - 1:]
            if size in SUBWORD_BYTES:
                hashed.append((value[:CHUNK] + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS))
        counts += np.bincount(np.concatenate(hashed), minlength=len(counts))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets] / max(1, counts.sum())


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Embeddings, output weights, and what calibration has found."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(11)
        self.languages = languages
        self.embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
        self.output = np.zeros((DIMENSIONS, len(languages)))
        self.temperature, self.threshold = 1.0, 0.0

    def probabilities(self, whole: np.ndarray) -> np.ndarray:
        """Probability of each language for averaged embeddings."""
        x = whole @ self.output / self.temperature
        x = np.exp(x - x.max(axis=-1, keepdims=True))
        return x / x.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether that is high enough to rely on."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        buckets, shares = subwords(text)
        p = self.probabilities(shares @ self.embeddings[buckets])
        return self.languages[p.argmax()], float(p.max()), bool(p.max() >= self.threshold)


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> LanguageModel:
    """Stochastic gradient descent over (buckets, shares) of documents, then calibration on those kept apart."""
    model = LanguageModel(sorted(set(labels)))
    if not labels:
        return model
    truth = np.searchsorted(model.languages, labels)
    rng = np.random.default_rng(12)
    order = rng.permutation(len(labels))
    apart = int(CALIBRATION * len(labels))
    learn, check = order[apart:], order[:apart]
    for epoch in range(EPOCHS):
        for i in rng.permutation(learn):
            buckets, shares = samples[i]
            whole = shares @ model.embeddings[buckets]
            error = model.probabilities(whole)
            error[truth[i]] -= 1
            rate = RATE * (1 - epoch / EPOCHS)
            back = model.output @ error
            model.output -= rate * np.outer(whole, error)
            model.embeddings[buckets] -= rate * shares[:, None] * len(buckets) * back
    if len(check):
        whole = np.array([shares @ model.embeddings[buckets] for buckets, shares in (samples[i] for i in check)])

        def loss(temperature: float) -> float:
            model.temperature = temperature
            logs = np.log(model.probabilities(whole) + 1e-12)
            doubt = 1 / (len(check) + 2)  # as if one more row were wrong, so that no probability is certain
            return -((1 - doubt) * logs[np.arange(len(check)), truth[check]] + doubt * logs.mean(axis=1)).mean()

        model.temperature = min(np.geomspace(0.05, 20, 53), key=loss)
        p = model.probabilities(whole)
        best, right = p.max(axis=1), p.argmax(axis=1) == truth[check]
        falling = np.argsort(-best)
        precise = np.flatnonzero(np.cumsum(right[falling]) >= PRECISION * np.arange(1, len(check) + 1))
        model.threshold = float(best[falling[precise[-1]]]) if len(precise) else 1.0
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on a sample of about ``most`` labelled documents, with LANGUAGE_DOCUMENTS or all of every language.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (a language); rows with nulls or
    without a letter are left out.  Without labelled rows every text is of unknown language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "label"))):
                if has_letter(text):
                    buckets, shares = subwords(text)
                    rows.append((str(doc_id), str(label), buckets.astype(np.int32).tobytes(), shares.astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.binary(), pa.binary()))],
                                             ["id", "label", "buckets", "shares"])

    sample = labelled_texts(docs, labels, most, LANGUAGE_DOCUMENTS).mapInArrow(run, "id string, label string, buckets binary, shares binary").collect()
    sample.sort()
    return fit([(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in sample], [r.label for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and accepted to every row, in place of columns of those names.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for texts that are null or
    have no letter.  ``accepted`` says whether the calibrated probability ``score`` reaches the
    threshold above which predictions were precise.  Rows, repeats and other columns stay.
    """
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    kept = docs.drop(*(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(f.name for f in added)])

    return kept.mapInArrow(run, StructType([*kept.schema, *added]))
