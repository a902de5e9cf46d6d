"""Text jobs: dictionary cleaning, corpus tokenising, term counts, naive Bayes training and
classification, and per-user category profiles.

Documents are corpus files keyed by their parent directory, which names the user who read
them.  Labelled documents (``doc_labels``) train the model; every document is classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import text as T
from footfall.session import read_table, spread, stored
from footfall.sources import sinks
from footfall.sources.corpus import clean_lexicon, decode_documents


def lexicon_clean(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary words with their roles."""
    return clean_lexicon(read_table(spark, root, "lexicon"))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return decode_documents(spread(read_table(spark, root, "corpus").select("path", "content")))


def corpus_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Each non-empty document's tokens in text order."""
    return T.tokenize(documents(spark, root), lexicon_clean(spark, root))


def document_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term frequencies per document (word unigrams)."""
    return T.term_counts(corpus_tokenize(spark, root), 1)


def document_keywords(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten words of every document that set it apart from the rest of the corpus, for tagging and search."""
    tokens = stored(corpus_tokenize(spark, root), "tokens")
    return T.keywords(stored(T.term_counts(tokens), "term-counts"), tokens.count(), n)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_labels").select(F.col("path").alias("doc_id"), F.col("category").alias("label"))


def category_model(spark: SparkSession, root: str) -> T.BayesModel:
    return T.train_bayes(document_term_counts(spark, root), _labels(spark, root))


def train_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Term counts per category from the labelled documents."""
    return category_model(spark, root).terms.select("label", "term", "n")


def _classify(spark: SparkSession, root: str, complement: bool) -> DataFrame:
    tokens = stored(corpus_tokenize(spark, root), "tokens")
    features = T.term_counts(tokens, 1)
    model = T.BayesModel(stored(T.train_bayes(features, _labels(spark, root)).terms, "category-model"))
    return T.classify_bayes(features, tokens.select("doc_id", "key"), model, complement=complement)


def classify_documents_multinomial(spark: SparkSession, root: str) -> DataFrame:
    """Most likely category of every document (multinomial naive Bayes, uniform prior)."""
    return _classify(spark, root, complement=False)


def classify_documents_complement(spark: SparkSession, root: str) -> DataFrame:
    """Category of every document by complement naive Bayes."""
    return _classify(spark, root, complement=True)


def reader_category_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Documents per user (directory key) and predicted category."""
    return T.category_profiles(classify_documents_complement(spark, root))


TRAINED_SHARE = 0.7


def category_model_evaluation(spark: SparkSession, root: str, trained: float = TRAINED_SHARE) -> DataFrame:
    """Test documents per editor category and predicted label, by a model that hasn't seen them.

    A hash of a document's raw content decides whether it trains, so copies stay together.
    """
    content = read_table(spark, root, "corpus")
    draw = F.conv(F.substring(F.md5("content"), 1, 8), 16, 10).cast("bigint")
    trains = content.select(F.col("path").alias("doc_id"), (draw < int(trained * 2**32)).alias("trains"))
    tokens = stored(corpus_tokenize(spark, root).join(trains, "doc_id"), "tokens")
    labels = _labels(spark, root).dropna().distinct().join(tokens.select("doc_id", "trains"), "doc_id")
    features = T.term_counts(tokens, 1)
    model = T.BayesModel(stored(T.train_bayes(features, labels.filter("trains")).terms, "category-model"))
    tests = labels.filter(~F.col("trains"))
    unseen = tokens.join(tests, "doc_id", "left_semi")
    predicted = T.classify_bayes(features.join(unseen, "doc_id", "left_semi"), unseen.select("doc_id", "key"), model, complement=True)
    return (tests.select("doc_id", F.col("label").alias("category")).join(predicted.select("doc_id", F.col("label").alias("predicted")), "doc_id")
            .groupBy("category", "predicted").agg(F.count(F.lit(1)).alias("docs")))


def run_tokenize(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``key<TAB>tokens`` lines (replacing earlier output); returns the failed-document count table."""
    toks = corpus_tokenize(spark, root)
    sinks.write_lines(toks.select(F.concat_ws("\t", "key", F.array_join("tokens", " ")).alias("value")), out, replace=True)
    return toks.filter("failed").agg(F.count(F.lit(1)).alias("FAILDOCS"))


# Expected-result SQL (DuckDB) for the dictionary cleaning.
LEXICON_CLEAN_SQL = r"""
select distinct word, role from (
  select regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') as word,
         case when starts_with(regexp_replace(file_path, '^.*/', ''), 'x-')
              then regexp_replace(regexp_replace(file_path, '^.*/', ''), '\.dic$', '') else 'vocabulary' end as role
  from lexicon)
where word <> '' and not starts_with(word, '#') and not regexp_full_match(word, '-[0-9]+')
"""


def run_category_profiles(spark: SparkSession, tokens_path: str, model_path: str, out: str) -> DataFrame:
    """Classify tokenised text (``key<TAB>tokens`` lines) with a stored model by complement
    naive Bayes and write ``key<TAB>label<TAB>docs`` lines, replacing earlier output.

    Returns one row: ``FAILDOCS``, the lines that hold no tokens field and so can't be
    classified, and ``unknown``, the documents without a known term.
    """
    from footfall.sources.corpus import read_keyed_text
    docs = read_keyed_text(spark, tokens_path)
    model = T.BayesModel.load(spark, model_path)
    labelled = T.classify_bayes(T.term_counts(docs, 1), docs.select("doc_id", "key"), model, complement=True)
    profiles = T.category_profiles(labelled)
    sinks.write_lines(profiles.select(F.concat_ws("\t", "key", "label", F.col("docs").cast("string")).alias("value")),
                      out, replace=True)
    failed = docs.select("doc_id", "failed").join(labelled.select("doc_id", "label"), "doc_id")
    return failed.agg(F.count_if("failed").alias("FAILDOCS"), F.count_if(F.col("label") == "unknown").alias("unknown"))
