"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a directory."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.isDirectory(path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or ``[]`` if it is missing."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
    statuses = filesystem.listStatus(path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    entries = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in entries if not name.startswith(("_", ".")))


def make_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file within a file system."""
    filesystem, path = resolve_hadoop_path(spark, source)
    if not filesystem.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
