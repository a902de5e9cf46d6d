import math
from collections import Counter

import pyarrow as pa
import regex

from footfall.operators import text as T
from footfall.plans import text as X

RUNS = regex.compile(r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", flags=regex.V1)


def lexicon_rows(spark, root):
    rows = spark.read.parquet(f"{root}/lexicon.parquet").collect()
    out = set()
    for r in rows:
        w = r.line.lstrip("﻿").strip(" \t\n\x0b\x0c\r")
        if not w or w.startswith("#") or regex.fullmatch(r"-[0-9]+", w):
            continue
        base = r.file_path.rsplit("/", 1)[-1]
        base = base[:-4] if base.endswith(".dic") else base
        out.add((w, base if base.startswith("x-") else "vocabulary"))
    return out


def brute_tokens(text, words, noise):
    found = []
    maxlen = max(map(len, words)) if words else 1
    for m in RUNS.finditer(text):
        run, base = m.group(), m.start()
        if not regex.match(r"\p{Han}", run):
            found.append((base, len(run), run.lower()))
            continue
        covered = [False] * len(run)
        for s in range(len(run)):
            for ln in range(1, maxlen + 1):
                if s + ln <= len(run) and run[s:s + ln] in words:
                    found.append((base + s, ln, run[s:s + ln]))
                    for q in range(s, s + ln):
                        covered[q] = True
        s = 0
        while s < len(run):
            if covered[s]:
                s += 1
                continue
            e = s
            while e < len(run) and not covered[e]:
                e += 1
            if e - s == 1:
                found.append((base + s, 1, run[s]))
            for q in range(s, e - 1):
                found.append((base + q, 2, run[q:q + 2]))
            s = e
    return [t for _, _, t in sorted(found) if t not in noise]


def test_lexicon_clean_matches_python(spark, sf001):
    got = {(r.word, r.role) for r in X.lexicon_clean(spark, sf001).collect()}
    assert got == lexicon_rows(spark, sf001)


def test_tokens_match_brute_force(spark, sf001):
    lex = lexicon_rows(spark, sf001)
    words = {w for w, r in lex if r == "vocabulary"}
    noise = {w for w, r in lex if r in ("x-noise-word", "x-noise-charactor")}
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{sf001}/corpus.parquet").collect()}
    got = {r.doc_id: (r.key, list(r.tokens), r.failed) for r in X.corpus_tokenize(spark, sf001).collect()}
    assert set(got) == {p for p, c in files.items() if len(c) > 0}
    for path, (key, tokens, failed) in got.items():
        raw = files[path]
        try:
            raw.decode("utf-8")
            bad = False
        except UnicodeDecodeError:
            bad = True
        assert failed == bad, path
        assert key == path.split("/")[-2]
        assert tokens == brute_tokens(raw.decode("utf-8", "replace"), words, noise), path


def test_small_segmentation_cases(spark):
    # Made-up dictionary and text: overlapping words, an uncovered stretch, Latin and digits.
    lex = spark.createDataFrame([("北京", "vocabulary"), ("北京大学", "vocabulary"), ("大学", "vocabulary"),
                                 ("的", "x-noise-charactor"), ("of", "x-noise-word")], "word string, role string")
    docs = spark.createDataFrame([("d1", "k", "北京大学的学生 Hello 2013年 of", False), ("d2", "k", "!!", False)],
                                 "doc_id string, key string, text string, failed boolean")
    got = {r.doc_id: list(r.tokens) for r in T.tokenize(docs, lex).collect()}
    assert got["d1"] == ["北京", "北京大学", "大学", "的学", "学生", "hello", "2013", "年"]
    assert got["d2"] == []


def test_classifiers_match_brute_force(spark, sf001):
    feats = {}
    for r in X.document_term_counts(spark, sf001).collect():
        feats.setdefault(r.doc_id, {})[r.term] = r.tf
    labels = {(r.path, r.category) for r in spark.read.parquet(f"{sf001}/doc_labels.parquet").collect()
              if r.category is not None}
    n = Counter()
    for path, lab in labels:
        for t, tf in feats.get(path, {}).items():
            n[(lab, t)] += tf
    model = {k: v for k, v in n.items() if v >= 1}
    got_model = {(r.label, r.term): r.n for r in X.train_category_model(spark, sf001).collect()}
    assert got_model == model
    labs = sorted({c for c, _ in model})
    nc = {c: sum(v for (c2, _), v in model.items() if c2 == c) for c in labs}
    vocab = {t for _, t in model}
    total = sum(nc.values())
    nt = Counter()
    for (c, t), v in model.items():
        nt[t] += v
    docs = {r.doc_id for r in X.corpus_tokenize(spark, sf001).collect()}
    multi = {r.doc_id: r.label for r in X.classify_documents_multinomial(spark, sf001).collect()}
    comp = {r.doc_id: r.label for r in X.classify_documents_complement(spark, sf001).collect()}
    assert set(multi) == docs and set(comp) == docs
    for d in docs:
        known = {t: tf for t, tf in feats.get(d, {}).items() if t in vocab}
        if not known:
            assert multi[d] == "unknown" and comp[d] == "unknown"
            continue
        ms = {c: sum(tf * math.log((model.get((c, t), 0) + 1) / (nc[c] + len(vocab))) for t, tf in known.items())
              for c in labs}
        cs = {c: sum(tf * math.log((nt[t] - model.get((c, t), 0) + 1) / (total - nc[c] + len(vocab)))
                     for t, tf in known.items()) for c in labs}
        assert multi[d] == min(labs, key=lambda c: (-ms[c], c))
        assert comp[d] == min(labs, key=lambda c: (cs[c], c))


def test_keywords_match_brute_force(spark, sf0001):
    counts = [tuple(r) for r in X.document_term_counts(spark, sf0001).select("doc_id", "term", "tf").collect()]
    documents, df = X.corpus_tokenize(spark, sf0001).count(), Counter(term for _, term, _ in counts)
    want = {}
    for doc, term, tf in counts:
        if df[term] < documents:
            want.setdefault(doc, []).append((-round(tf * math.log(documents / df[term]), 9), term))
    got = {}
    for r in X.document_keywords(spark, sf0001).orderBy("doc_id", "rank").collect():
        got.setdefault(r.doc_id, []).append((-round(r.weight, 9), r.term))
        assert r.rank == len(got[r.doc_id])
    assert got == {doc: sorted(terms)[:10] for doc, terms in want.items()}


def test_keywords_leave_out_terms_of_all_documents(spark):
    counts = spark.createDataFrame([("a", "x", 5), ("b", "x", 1), ("b", "y", 2), ("b", "w", 2)], "doc_id string, term string, tf bigint")
    assert [(r.doc_id, r.rank, r.term) for r in T.keywords(counts, 2, 1).collect()] == [("b", 1, "w")]
    assert T.keywords(counts.limit(0), 0).count() == 0


def test_tokens_of_many_texts_are_not_held_at_once(monkeypatch):
    monkeypatch.setattr(T, "CHARACTERS", 10)
    texts = ["one two", "three", None, "four five six", "seven"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list("abcde"), "key": list("vwxyz"), "text": texts, "failed": [False] * 5})
    parts = list(T.tokenized(iter([batch]), frozenset(), frozenset({"two"}), []))
    assert [len(part) for part in parts] == [2, 2, 1]
    assert pa.Table.from_batches(parts).select(["doc_id", "tokens"]).to_pylist() == [
        {"doc_id": d, "tokens": t} for d, t in zip("abcde", [["one"], ["three"], [], ["four", "five", "six"], ["seven"]])]
