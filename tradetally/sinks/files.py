"""File system operations that the DataFrame API does not provide, for any Hadoop-compatible URI."""

import re

from pyspark.sql import SparkSession

# Controls whether a successful write creates a _SUCCESS marker. The default varies between clusters.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI with a file system scheme and an absolute path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under `folder`, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Hadoop and Spark treat `location` as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern, relative to `folder`."""
    paths = (
        status.getPath().toString().split("/")
        for status in _glob(spark, folder, pattern)
    )
    return ["/".join(parts[-1 - pattern.count("/") :]) for parts in paths]


def find_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Recursively find paths ending in `suffix` that Spark's readers skip because of a leading underscore or dot."""
    hidden_paths, parent_glob = [], ""
    while len(_glob(spark, folder, f"{parent_glob}*")):
        hidden_paths += glob_relative_paths(
            spark, folder, f"{parent_glob}[_.]*{suffix}"
        )
        parent_glob += "[!_.]*/"
    return hidden_paths


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(path)


def write_note(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file, such as a completion marker."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedDirectory:
    """A directory created and owned by this process. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._file_system, self._path = _resolve_hadoop_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
