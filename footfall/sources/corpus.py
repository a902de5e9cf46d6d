"""Corpus and lexicon sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "vocabulary"


def decode_documents(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """(doc_id, key, text, failed) for every non-empty file.

    ``key`` is the parent directory's name.  Content is decoded as UTF-8 with each invalid
    sequence replaced by U+FFFD; ``failed`` marks content that was not valid UTF-8.
    """
    raw = F.col(content_col).cast("string")
    return (files.filter(F.length(F.col(content_col)) > 0)
            .select(F.col(path_col).alias("doc_id"),
                    F.element_at(F.split(F.col(path_col), "/"), -2).alias("key"),
                    F.make_valid_utf8(raw).alias("text"),
                    (~F.is_valid_utf8(raw)).alias("failed")))


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root/<key>/``, read whole (never split) as one document.

    Small files are packed into shared tasks by the file source's split planning
    (``spark.sql.files.maxPartitionBytes`` and ``openCostInBytes``).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "content"))
    return decode_documents(files.withColumn("path", F.regexp_replace("path", "^file:", "")))


def clean_lexicon(lines: DataFrame, path_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """(word, role) from raw dictionary lines.

    A leading byte-order mark and surrounding white space are removed; blank lines, ``#``
    comments and ``-N`` trailers are skipped.  The role is the file's base name without
    ``.dic`` when it starts with ``x-``, otherwise ``vocabulary``.
    """
    word = F.regexp_replace(F.regexp_replace(F.col(line_col), "^\ufeff", ""), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    base = F.regexp_replace(F.element_at(F.split(F.col(path_col), "/"), -1), r"\.dic\z", "")
    role = F.when(base.startswith("x-"), base).otherwise(F.lit(VOCABULARY))
    return (lines.select(word.alias("word"), role.alias("role"))
            .filter((F.col("word") != "") & ~F.col("word").startswith("#") & ~F.col("word").rlike(r"^-[0-9]+\z"))
            .distinct())


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Raw ``*.dic`` lines under ``root`` as (file_path, line)."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.dic").text(root)
            .select(F.input_file_name().alias("file_path"), F.col("value").alias("line")))


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, key, tokens, failed) from ``key<TAB>space-separated tokens`` lines, one document per line.

    A line without a tab has failed: it is a key with no tokens; ``doc_id`` is the line's file and position.
    """
    lines = spark.read.text(path).select(F.col("value"), F.input_file_name().alias("_file"),
                                         F.monotonically_increasing_id().alias("_pos"))
    parts = F.split(F.col("value"), "\t", 2)
    tokens = F.filter(F.split(F.coalesce(F.get(parts, 1), F.lit("")), " "), lambda t: t != "")
    return lines.select(F.concat_ws("#", "_file", F.col("_pos").cast("string")).alias("doc_id"),
                        F.get(parts, 0).alias("key"), tokens.alias("tokens"), (F.size(parts) < 2).alias("failed"))
