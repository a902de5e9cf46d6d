import random

import numpy as np

from footfall.llm import language

SYLLABLES = {"en": ["the", "ing", "th", "er", "and"], "de": ["sch", "ung", "ein", "ü", "keit"], "fr": ["eau", "é", "ou", "que", "tion"]}
SCHEMA = "doc_id long, text string, score string, lang string"


def rows_of(rng, n):
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60))]
        rows.append((i, " ".join(words).capitalize(), "clash", lang))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = rows_of(random.Random(1), 500)
    odd = [(900, None, None, "en"), (901, "", None, None), (902, "12 ... Ⅷ", None, "de"), (None, "the thing and", None, "en"), (None, "the thing and", None, "en"),
           (903, "schung " * 100_000, None, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    model = language.train(df, df.filter("doc_id < 400 or doc_id >= 900").selectExpr("doc_id", "lang AS label"))
    got = language.identify(df, model).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r for r in got}
    assert np.mean([found[i].lang_pred == lang for i, _, _, lang in rows if i >= 400]) >= 0.97
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0, False) for i in (900, 901, 902))
    assert found[None].lang_pred == "en" and found[903].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_or_rows(spark):
    df = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    model = language.train(df, df.selectExpr("doc_id", "lang AS label"))
    assert [r.lang_pred for r in language.identify(df, model).collect()] == ["und"]
    assert language.identify(df.limit(0), model).count() == 0


def test_chunks_leave_long_texts_nearly_alike(monkeypatch):
    text = "schönes wetter heute " * 500
    whole = dict(zip(*language.subwords(text)))
    monkeypatch.setattr(language, "CHUNK", 1000)
    parts = dict(zip(*language.subwords(text)))
    assert max(abs(parts.get(b, 0) - s) for b, s in whole.items()) < 1e-3
