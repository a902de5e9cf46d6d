import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm import packing
from footfall.llm.tokens import encoder, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "  ", "a", "a ", "a  ", " a", "  a b", "a   b", "a \n b", "a\n\n b", "a \nb", "\n", "it's  I'll x\ty\t\tz ", "x\x1c. \x1d y\x85z",
    "über ß ñandú 12 345!?... $$$ ***", "日本語 テキスト", "נוסח עברי", "🙂🙂 👩‍👩‍👧", "one<|endoftext|> two <|endoftext|>", "   wide　 blanks ", "ⅷ ² ٣ x٣",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_match_the_tokenizer(plain):
    rng = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("ab 'sé\n\t .,1\x1c", k=40)) for _ in range(3000)]
    encode = encoder(tokenizer_path()).encode
    for text in texts:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_differencing_is_nearly_even_and_complete():
    rng = random.Random(4)
    sizes = [rng.randint(1, 512) for _ in range(400)]
    dealt = packing.differencing(sizes, 32)
    assert sorted(i for w in dealt for i in w) == list(range(400))
    sums = [sum(sizes[i] for i in w) for w in dealt]
    assert max(sums) - min(sums) <= 100
    assert packing.differencing([], 3) == [[], [], []]


def test_window_count_rises_beyond_capacity():
    packer = packing.Packer(window=8, group=4)
    packer.room = 8  # no spare room, so that uneven windows must overflow
    sequences = [s for n in (5, 5, 5, 5, 5, 7) for s in packer.add(packing.Piece((n, n), 0, np.arange(n)))] + list(packer.finish())
    lengths = [sum(len(p.ids) for p in s) for s in sequences]
    assert sum(lengths) == 32 and max(lengths) <= 8


def check(rows, texts, plain, window):
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        want = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(docs[doc_id], key=lambda r: r.start)
        assert b"".join(r.tokens for r in own) == want.tobytes()
        assert all(r.doc_tokens == len(want) and r.length == len(r.tokens) // 4 for r in own)
        assert [r.start for r in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    padded = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(r.length for r in own)
        assert 0 < total <= window
        padded += 0 if total & (total - 1) == 0 else window - total
    return padded


def test_every_id_is_packed_once(spark, plain):
    rng = random.Random(8)
    words = ["the", "Haus", "über", "run", "\n", "x1"]
    texts = dict(enumerate(ODD_TEXTS)) | {100 + i: " ".join(rng.choices(words, k=int(10 ** rng.uniform(0, 4)))) for i in range(300)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS tokens")
    rows = packing.pack(df.repartition(3)).collect()
    padded = check(rows, texts, plain, 2048)
    assert padded < 0.01 * sum(r.length for r in rows)


def test_repeated_null_and_missing_rows(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (None, None)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(r.doc_tokens for r in got if r.start == 0) == [1, 2, 3, 3]
    assert sum(r.length for r in got) == 9
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
