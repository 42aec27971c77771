"""Utilities to inspect and create paths on any Hadoop-compatible file system. No deletes."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_path_parts(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Return the paths matching a glob pattern, each split into its components."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString().split("/")
        for status in fs.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
