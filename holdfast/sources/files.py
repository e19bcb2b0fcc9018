"""Helpers for directories and small text files on any Hadoop-compatible file system. None delete or overwrite data."""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import SettingsError


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise SettingsError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(purpose)}"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, so that losing an executor cannot change its contents."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI, for libraries that are unaware of Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{parent(path)}/{unique_name('_draft')}"
    )
    if fs.exists(target_path):
        raise FileExistsError(path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=1))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the names, sizes and modification times of the files under a path, without opening them."""
    if not glob_paths(spark, path):
        return "absent"
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = listing_df.selectExpr(
        "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{n_files}:{digest}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects via the JVM gateway, as PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
