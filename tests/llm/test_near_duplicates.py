import random

import numpy as np
import xxhash

from footfall.llm import near_duplicates as nd
from footfall.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    words = [w for w in (text or "").translate({c: chr(c + 32) for c in range(65, 91)}).encode().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest reachable id of every (id, fingerprint), by comparing all pairs."""
    name = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, f in prints:
            for j, g in prints:
                if (f ^ g).bit_count() <= max_bits and name[j] < name[i]:
                    name[i], changed = name[j], True
    return name


def test_fingerprint_matches_definition():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one two", "A b A b A b", "ÄRGER Ärger x y z", "x" * 5000]
    texts += [" ".join(rng.choices(["The", "cat", "über", "dog.", "ran"], k=n)) for n in (3, 7, 255, 256, 900)]
    for text in texts:
        assert nd.fingerprint(text) == plain_fingerprint(text)
    long = " ".join(map(str, range(70_000)))  # more shingles than one chunk holds
    assert nd.fingerprint(long) == nd.fingerprint(long.replace(" ", "\n\n"))


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = []
    for i in range(300):
        f = rng.choice(base)
        for b in rng.sample(range(64), rng.randint(0, 4)) if i % 2 else rng.sample(range(0, 64, 6), 5):
            f ^= 1 << b
        prints.append((i, f))
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in prints]
    df = spark.createDataFrame(signed, "doc_id long, fingerprint long")
    for node_rows in (50_000, 12):  # the second splits the larger nodes again
        got = df.join(nd.group_names(df, 2, node_rows), "fingerprint").select("doc_id", "component_id").collect()
        assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 2)


def test_one_dense_node_gives_a_spanning_forest():
    codes = np.arange(4096, dtype=np.int64)
    links = nd._links(np.stack([np.zeros_like(codes), np.zeros_like(codes), codes]), 2)
    assert links.num_rows == 4095


def test_odd_rows(spark):
    near = "a b c d e f g"
    rows = [(4, near, "x"), (2, near, "y"), (2, near, "y"), (7, None, None), (5, "", None), (None, near, None), (None, "other words here", None)]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(4, 2), (2, 2), (2, 2), (7, 5), (5, 5), (None, 2), (None, None)], key=str)
    kept = nd.keep_first(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(2, near), (5, ""), (None, "other words here")], key=str)
    assert nd.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(900, 990)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 900 for i in [*range(901, 990), 1000]}} | ({0: 0} if 0 in got else {}) | ({900: 900} if 900 in got else {})
