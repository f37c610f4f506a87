"""File operations for any Hadoop-compatible file system: HDFS, object stores or local disk."""

import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, or ``[]`` if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: fetching thousands of entries individually over Py4J takes seconds.
    statuses = fs.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return [path.rpartition("/")[2] for path in listing.split("\n") if path]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file via a temporary file and rename, so partial writes are never visible."""
    require_path_absent(spark, path)
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = _get_java_class(spark, _PATH_CLASS)(
        hadoop_path.getParent(), f"_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file written by ``write_small_file``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def starts_with(spark: SparkSession, uri: str, prefix: bytes) -> bool:
    """Return whether a file starts with ``prefix``, given its URI as returned by ``inputFiles``."""
    fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(prefix))) == prefix
    finally:
        stream.close()


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class by its fully qualified name.

    This avoids chained attribute access, which searches every JAR for each package segment.
    """
    return getattr(spark._jvm, name)
