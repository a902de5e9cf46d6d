import os
import tempfile

from pyspark.sql import functions as F
from footfall.operators import pagerank as PR
from footfall.operators import text as T
from footfall.sources.preferences import read_triples


def test_ngram_features(spark):
    docs = spark.createDataFrame([("d1", ["a", "b", "a", "b"]), ("d2", ["x"]), ("d3", [])],
                                 "doc_id string, tokens array<string>")
    got = {(r.doc_id, r.term): r.tf for r in T.term_counts(docs, 2).collect()}
    assert got == {("d1", "a"): 2, ("d1", "b"): 2, ("d1", "a b"): 2, ("d1", "b a"): 1, ("d2", "x"): 1}


def test_text_graph_with_starting_ranks(spark):
    base = tempfile.mkdtemp(prefix="graph-")
    with open(os.path.join(base, "edges.csv"), "w") as fh:
        fh.write("1,2\n1\t3\n1,4\n2,3\n2,4\n3,4\n4,2\nbad,row\n")
    with open(os.path.join(base, "ranks.csv"), "w") as fh:
        fh.write("1,1\n2,1\n3,1\n4,1\n5,1\n")
    edges = read_triples(spark, os.path.join(base, "edges.csv"), "src bigint, dst bigint")
    start = read_triples(spark, os.path.join(base, "ranks.csv"), "node bigint, rank double")
    assert edges.count() == 7
    got = {r.node: r.rank for r in PR.pagerank_fixed(edges, start=start).collect()}
    # Node 5 has no edges: it is a node of the graph, and it only ever holds the teleport share.
    assert set(got) == {1, 2, 3, 4, 5}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert got[1] == got[5]
