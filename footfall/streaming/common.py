"""Streaming building blocks: table streams and versioned result tables.

A stateful query in ``update`` mode emits, per micro-batch, the keys whose values changed.
``write_versions`` stores each micro-batch under its own ``batch_id`` folder (overwritten if
the batch is replayed after a failure), and ``latest_versions`` reads the current value of
every key as the row from its highest batch.  With the query's checkpoint this gives
exactly-once results across restarts without rewriting the whole table each batch.

Once the batches since the last fold weigh as much as the table itself, they are folded into a new
copy of it.  So a reader never reads much more than twice the table, and all folding together
writes about as much as the batches did.  Folders of batches up to the last fold aren't read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root``.

    A folder ``root/name.parquet/`` (or ``root/name/``) is streamed as files land in it; a
    single file ``root/name.parquet`` is picked out of ``root`` by name.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for folder in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        if _is_dir(spark, folder):
            return reader.schema(spark.read.parquet(folder).schema).parquet(folder)
    single = os.path.join(root, f"{name}.parquet")
    return (reader.schema(spark.read.parquet(single).schema)
            .option("pathGlobFilter", f"{name}.parquet").parquet(root))


def _batches(spark: SparkSession, folder: str, marker: str = "") -> dict[int, int]:
    """Bytes of every batch stored under ``folder``, with a ``marker`` file if one is named."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "batch_id=*", marker))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getParent() if marker else s.getPath() for s in fs.globStatus(pattern) or []]
    return {int(p.getName().split("=")[1]): fs.getContentSummary(p).getLength() for p in found}


def _last_fold(spark: SparkSession, out: str) -> tuple[int, int]:
    """The last batch folded into a complete table and that table's bytes; (-1, 0) without one."""
    return max(_batches(spark, os.path.join(out, "folded"), "_SUCCESS").items(), default=(-1, 0))


def write_versions(out: str, keys: list[str], fold_after: int = 8):
    """A ``foreachBatch`` function storing each micro-batch's rows by ``keys`` under ``out``.

    Batches are folded when there are ``fold_after`` of them and they weigh as much as the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, versions = batch.sparkSession, os.path.join(out, "versions")
        batch.write.mode("overwrite").parquet(os.path.join(versions, f"batch_id={batch_id}"))
        folded, size = _last_fold(spark, out)
        since = [s for b, s in _batches(spark, versions).items() if b > folded]
        if len(since) >= fold_after and sum(since) >= size:
            latest_versions(spark, out, keys).write.mode("overwrite").parquet(os.path.join(out, "folded", f"batch_id={batch_id}"))
    return write


def latest_versions(spark: SparkSession, out: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Each key's row from the highest batch that wrote it."""
    versions = os.path.join(out, "versions")
    if not _is_dir(spark, versions):
        if schema is None:
            raise FileNotFoundError(versions)
        return spark.createDataFrame([], schema)
    folded, _ = _last_fold(spark, out)
    df = spark.read.parquet(versions).filter(F.col("batch_id") > folded)
    if folded >= 0:
        df = df.unionByName(spark.read.parquet(os.path.join(out, "folded", f"batch_id={folded}")).withColumn("batch_id", F.lit(folded)))
    values = [c for c in df.columns if c not in (*keys, "batch_id")]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def run_available(query_writer, checkpoint: str):
    """Start a stream writer with an ``availableNow`` trigger and wait for it to drain."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


__all__ = ["table_stream", "write_versions", "latest_versions", "run_available"]
