import os
import tempfile

from footfall.operators import text as T
from footfall.plans import text as X
from footfall.sources.corpus import clean_lexicon, read_corpus, read_keyed_text, read_lexicon


def test_read_corpus_tree(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    # Made-up documents: a mixed-script file, an empty one, invalid UTF-8, a BOM, a non-ASCII folder name.
    files = {"u1/a.txt": "北京大学 Hello\r\n2013".encode(), "u1/empty.txt": b"", "u2/bad.txt": b"ok \xff\xfe end",
             "读者/bom.txt": "﻿你好".encode()}
    for rel, data in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    docs = {os.path.basename(r.doc_id): r for r in read_corpus(spark, root).collect()}
    assert set(docs) == {"a.txt", "bad.txt", "bom.txt"}
    assert docs["a.txt"].key == "u1" and not docs["a.txt"].failed
    assert docs["bad.txt"].failed and "�" in docs["bad.txt"].text
    assert docs["bom.txt"].key == "读者"


def test_read_lexicon_tree(spark):
    root = tempfile.mkdtemp(prefix="dic-")
    os.makedirs(os.path.join(root, "vocabulary"))
    with open(os.path.join(root, "vocabulary", "general.dic"), "w", encoding="utf-8") as fh:
        fh.write("﻿# comment\r\n北京\r\n  大学  \r\n\r\n-3\r\n北京\r\n")
    with open(os.path.join(root, "x-noise-word.dic"), "w", encoding="utf-8") as fh:
        fh.write("的\n")
    with open(os.path.join(root, "readme.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a dictionary\n")
    got = {(r.word, r.role) for r in clean_lexicon(read_lexicon(spark, root)).collect()}
    assert got == {("北京", "vocabulary"), ("大学", "vocabulary"), ("的", "x-noise-word")}


def test_keyed_text_classification_round_trip(spark, sf001):
    base = tempfile.mkdtemp(prefix="classify-")
    X.run_tokenize(spark, sf001, os.path.join(base, "tokens"))
    X.category_model(spark, sf001).save(os.path.join(base, "model"))
    docs = read_keyed_text(spark, os.path.join(base, "tokens"))
    assert docs.count() == X.corpus_tokenize(spark, sf001).count()
    X.run_category_profiles(spark, os.path.join(base, "tokens"), os.path.join(base, "model"), os.path.join(base, "out"))
    got = {}
    for r in spark.read.text(os.path.join(base, "out")).collect():
        key, label, n = r.value.split("\t")
        got[(key, label)] = int(n)
    want = {(r.key, r.label): r.docs for r in X.reader_category_profiles(spark, sf001).collect()}
    assert got == want


def test_keyed_text_without_tab(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="kt-"), "t.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("k1\ta b  c\nk2\n")
    rows = sorted((r.key, list(r.tokens)) for r in read_keyed_text(spark, path).collect())
    assert rows == [("k1", ["a", "b", "c"]), ("k2", [])]
    assert T.term_counts(read_keyed_text(spark, path)).count() == 3
