"""File and directory helpers that use the same Hadoop FileSystem as Spark does for a given path."""

import uuid

from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker, even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint, based on modification time and size, that changes when the file is replaced."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent``. Only that directory is deleted when the JVM exits."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent.rstrip('/')}/marketloom-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()
