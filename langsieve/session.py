"""Session-level helpers: where jobs write their working files, and defaults.

Jobs never pick a machine-local temporary folder on a cluster. Working files
(saved models, stream checkpoints, sinks, lineage cuts) go under the shared
folder named by ``spark.checkpoint.dir``. Only a ``local[...]`` session without
that setting gets a fresh folder of its own, as tests and single-machine runs
need.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a session running these jobs should have; tests and the timing
# script build their sessions from them. AQE re-plans shuffles at run time and
# splits skewed join partitions (one host or one text can hold a large share).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set through
    ``SparkContext.setCheckpointDir``). A local-mode session without one gets a
    new folder under the system temporary directory; a cluster session without
    one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="langsieve-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "langsieve writes models, stream checkpoints and lineage cuts there"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the session's working folder."""
    return "/".join([checkpoint_root(spark), "langsieve", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder unique to this call, for outputs that must start empty."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def scratch_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for intermediate tables, deleted when the session's JVM exits.

    All of a session's scratch folders lie under one folder named by its
    application id, which this session alone creates and marks for deletion.
    """
    root = work_dir(spark, "scratch", spark.sparkContext.applicationId)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return "/".join([root, *parts, uuid.uuid4().hex[:12]])


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(
    df: DataFrame, name: str, partition_by: str | None = None, compression: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` once as a scratch table in the shared folder and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before. The shuffle files of
    the write are dropped as soon as it ends. ``compression`` names a Parquet codec
    other than the session's. ``rows_per_file`` limits the rows of a file: Parquet readers
    take thousands of rows at once, but never from two files, which matters for very large rows.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        if compression:
            writer = writer.option("compression", compression)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` as (row, doc): a number that no other row has, and the row itself.

    Written once, so the numbers hold for every later use of the table. They tell
    rows apart whose ids are null or repeated.
    """
    return written(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def input_key(path: str) -> str:
    """Short stable digest of an input folder, to key saved artefacts by input.

    Only plain local paths are made absolute; addresses with a scheme stay as given.
    """
    address = path.rstrip("/") if ":/" in path else os.path.abspath(path)
    return hashlib.sha1(address.encode("utf-8")).hexdigest()[:12]


def input_state(spark: SparkSession, *paths: str) -> str:
    """Short digest of the files under ``paths``: their addresses, sizes and times of change.

    Work saved under this key is found again while the input stays as it is, and
    never after it has changed. File contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    entry = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(str(files.agg(F.count(F.lit(1)), F.sum(entry)).first()).encode("utf-8")).hexdigest()[:12]


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``, which tells a later run that a step is complete."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


# Rows per task for iterative model fitting. Each solver iteration merges one
# dense gradient (or statistics array) per task, 2 MB at 262,144 features, so
# tasks should carry enough rows to outweigh that.
ROWS_PER_FIT_TASK = 50_000
# Rows per task for random forests, which keep each row as a dense array of all
# columns while they are fitted: 16 KB at 4,096 columns, so 160 MB per task.
ROWS_PER_FOREST_TASK = 10_000
# Rows per task when a pipeline turns raw text into features: tokenising and
# hashing whole documents is heavy, so that part runs on more, smaller tasks.
ROWS_PER_TEXT_TASK = 1_000


def fit_partitions(spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_FIT_TASK) -> int:
    """Partitions for fitting ``n_rows``, so that no task grows with the data."""
    return max(1, math.ceil(n_rows / rows_per_task))


def solver_partitions(n_rows: int) -> int:
    """Partitions for logistic regression, which merges one dense gradient per task and iteration.

    They grow with the square root of the rows, so merging does not outgrow the data.
    """
    return max(1, math.ceil(math.sqrt(n_rows / ROWS_PER_FIT_TASK)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
