"""Jobs over a data folder, one per operator of this package; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import codebooks, graph_search, language, lexical_search, main_text, mixing, near_duplicates, packing, quality, secrets, top_k, toxicity
from footfall.llm.samples import fold
from footfall.session import read_table, stored


QUALITY_FOLDS = TOXICITY_FOLDS = 5
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    pieces = packing.pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.taken_words(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and digest of the basic kinds, all reported spans, and how many look live."""
    found = secrets.scan(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, secrets.BASE_KINDS), F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(secrets.reported()).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that hasn't seen the labels of the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, spark, root))
    return scored.select("doc_id", (fold("doc_id", QUALITY_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, spark: SparkSession, root: str) -> quality.AttentionModel:
    """A model fitted to the quality labels of a data folder, without the held-out fold."""
    labels = read_table(spark, root, "labels").filter(fold("doc_id", QUALITY_FOLDS) != 0)
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document by a model that hasn't seen the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language.train(docs, docs.filter(~held_out).select("doc_id", F.col("lang").alias("label")))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, root, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k.largest_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return graph_search.nearest(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as sixteen codebook entries, with its error, that of all vectors of its label, and a digest of the codebooks."""
    codes, books = codebooks.compress(read_table(spark, root, "embeddings").select("vec_id", "label", "embedding"))
    code = F.lower(F.array_join(F.transform("code", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    coded = stored(codes.select("vec_id", "label", code.alias("code"), "error"), "vector-codes")
    return (codebooks.with_total(coded, "label", "error", "label_error").drop("label")
            .withColumn("codebooks_sha256", F.lit(codebooks.digest(books))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document by a model that hasn't seen the labels of the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", TOXICITY_FOLDS) == 0
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))
