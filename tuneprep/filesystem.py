"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _as_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a JVM array of paths to strings, fetching it in one Py4J call instead of one per element."""
    lines = (
        _java_class(spark, "scala.Predef").genericWrapArray(java_array).mkString("\n")
    )
    return lines.split("\n") if lines else []


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.rpartition("/")[2] for path in _as_strings(spark, paths))


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``DataFrame.inputFiles``, fetched in bulk to stay fast even for a million files."""
    return _as_strings(df.sparkSession, df._jdf.inputFiles())


def input_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size of the input files of ``df``, or None if there are none or more than ``max_files``."""
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return None
    resolved = (resolve(spark, _java_class(spark, "java.net.URI")(uri)) for uri in uris)
    return sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)


def write_text(
    spark: SparkSession, path: str, text: str = "", overwrite: bool = False
) -> None:
    """Write a small UTF-8 file. Fail if it already exists, unless ``overwrite`` is set."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file by renaming a temporary file, so readers never see a partial write."""
    write_text(spark, f"{path}.draft", text, overwrite=True)
    fs, temp_path = resolve(spark, f"{path}.draft")
    if not fs.rename(temp_path, resolve(spark, path)[1]):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
