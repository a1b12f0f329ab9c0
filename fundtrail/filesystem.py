"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Serialize the listing as `{path,path}` in the JVM to fetch it in one Py4J call instead of several per entry.
    apache = spark._jvm.org.apache
    listing = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    )
    return f",{listing[1:-1]}".split(f",{to_absolute_path(spark, path).rstrip('/')}/")[
        1:
    ]


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Use only for new paths generated by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(fs.makeQualified(hadoop_path))


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, raising `FileExistsError` if it already exists.

    Exactly one concurrent writer succeeds on a local disk or any file system with atomic rename, such as HDFS.
    """
    parent_dir, _, name = path.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        return _create_local_file(
            Path(fs.makeQualified(hadoop_path).toUri().getPath()), text
        )
    _, temp_path = _get_fs_and_path(spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file written by `create_file`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only for directories named and created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _create_local_file(path: Path, text: str) -> None:
    """Create a local file atomically using a hard link, which fails if the target exists (a rename would overwrite)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}.{uuid.uuid4().hex}")
    temp_path.write_text(text, encoding="utf-8")
    try:
        path.hardlink_to(temp_path)
    finally:
        temp_path.unlink()
