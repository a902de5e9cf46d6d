"""Session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "footfall",
                  driver_memory: str = "12g") -> SparkSession:
    """A session with the settings every job assumes.

    Adaptive execution re-plans joins and coalesces partitions from runtime sizes and splits
    skewed join partitions; the zone is UTC so zone-less timestamps never shift.  In local
    mode the driver JVM is the only executor, so its heap is sized here.
    """
    builder = SparkSession.builder.master(master)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # checkpoints go once nothing refers to them any more
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # state of running counters stays on disk, so it may outgrow an executor's memory
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


_LOCAL_ROOT: str | None = None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs checkpoint under it and streaming jobs keep their progress and output
    there.  Only a local-mode session without the setting (a test run) gets a fresh folder
    under the system temporary directory; a cluster session without it is an error.
    """
    global _LOCAL_ROOT
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="footfall-")
    return _LOCAL_ROOT


_SCRATCH: dict[str, str] = {}


def scratch_dir(spark: SparkSession) -> str:
    """This application's own folder under the shared root, deleted when its driver JVM ends.

    A driver that is killed leaves its folder behind; its name holds the application id.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _SCRATCH:
        path = os.path.join(shared_root(spark), "footfall-runs", f"{sc.applicationId}-{uuid.uuid4().hex}")
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.mkdirs(folder)
        fs.deleteOnExit(folder)
        _SCRATCH[sc.applicationId] = path
    return _SCRATCH[sc.applicationId]


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint()`` writes to, registered on first use."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(scratch_dir(spark), "lineage"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, which lasts as long as the application."""
    return os.path.join(scratch_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df, name: str):
    """Write a table to the shared folder and read it back.

    A checkpoint keeps the size that the planner guessed for its plan, and guesses multiply with
    every join of a long loop; a stored table has its own size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df):
    """Repartition a scan that yields fewer partitions than the cluster has task slots.

    Parsing raw lines is CPU-bound per row.  A large input arrives in many splits and is
    returned unchanged (no extra shuffle); a small one held in a single file or row group
    would otherwise be parsed by one task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
