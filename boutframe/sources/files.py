"""File operations that PySpark lacks. They use the Hadoop FileSystem API, so they work wherever Spark can write."""

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a folder that match a glob pattern."""
    file_system, path = _get_path_and_filesystem(
        spark, f"{literal_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_path_and_filesystem(spark, location)
    return file_system.exists(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    file_system, path = _get_path_and_filesystem(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_path_and_filesystem(spark, folder)
    return file_system.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI."""
    file_system, path = _get_path_and_filesystem(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_path_and_filesystem(spark, folder)
    file_system.delete(path, True)


def touch(spark: SparkSession, file: str) -> None:
    file_system, path = _get_path_and_filesystem(spark, file)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    file_system, path = _get_path_and_filesystem(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file: str) -> str:
    file_system, path = _get_path_and_filesystem(spark, file)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def _get_path_and_filesystem(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
