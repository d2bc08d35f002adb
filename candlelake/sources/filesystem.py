"""File system helpers for the session's configured storage: local, HDFS or an object store."""

from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI with mount points resolved, for non-Spark readers. The path need not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    if hadoop_path.isRoot() or fs.exists(hadoop_path):
        return fs.resolvePath(hadoop_path).toUri().toASCIIString()
    return f"{resolve_uri(spark, hadoop_path.getParent().toString()).rstrip('/')}/{quote(hadoop_path.getName())}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match the glob `pattern`, sorted and relative to `folder`."""
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = _fetch_paths_from_jvm(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )
    return sorted(
        "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths
    )


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the same paths as `rows.inputFiles()`, without a JVM round trip per file."""
    return _fetch_paths_from_jvm(rows.sparkSession, rows._jdf.inputFiles())


def _fetch_paths_from_jvm(spark: SparkSession, paths) -> list[str]:
    # Concatenate in the JVM, because fetching the paths one by one takes far longer than listing them.
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return the file's last modification time in UTC."""
    fs, hadoop_path = _resolve_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file exists."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent folders. Fails if the file exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
