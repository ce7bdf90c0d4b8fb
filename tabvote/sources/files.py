"""Helpers for paths, small files and intermediate data on any file system that Spark can access."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Bypass Hadoop's local checksum files, which would make reads of a hand-edited parameter file fail.
    if file_system.getUri().getScheme() == "file":
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an equivalent glob, since file streams accept only directories and globs."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    folder, name = posixpath.split(path)
    return join(folder, f"{{{name}}}") if file_system.isFile(hadoop_path) else path


def is_too_small_to_split(df: DataFrame, n_tasks: int) -> bool:
    """Return whether ``df`` reads too few files and bytes for Spark to create ``n_tasks`` input splits."""
    # Count in the JVM, because ``inputFiles`` fetches the names into Python one at a time.
    n_files = len(df._jdf.inputFiles())
    if not 0 < n_files < n_tasks:
        return False
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesOpenCostInBytes(), sql_conf.filesMaxPartitionBytes()
    )
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    return n_bytes // min_split_bytes + n_files < n_tasks


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` naming the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found: {path}")
    return str(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as parameters or model weights, into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. Spark's ``_SUCCESS`` marker isn't used, as a cluster may disable it."""
    write_bytes(spark, join(folder, COMPLETE_MARKER), b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join(folder, COMPLETE_MARKER))


def shared_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if checkpoint_dir is None and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabvote-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for outputs with no explicit destination."""
    return join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet, for large, wide results whose later scans benefit from column pruning."""
    return overwrite_table(df, scratch_path(df.sparkSession, prefix), "rows")


def materialize_partitioned(df: DataFrame, prefix: str, by: str) -> DataFrame:
    """Materialize ``df`` partitioned on the ``by`` column, so that later scans can prune partitions."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return join(folder, f"{name}.parquet")


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite one table and read it back, leaving the rest of ``folder`` unchanged."""
    df.write.parquet(table_path(folder, name), "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))
