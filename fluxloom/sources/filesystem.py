"""Path and file utilities backed by the same file systems that Spark reads from."""

import json
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a folder with a ``_SUCCESS`` marker."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    return resolve(spark, path)[1].toUri().toASCIIString()


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI. Safe to call on executors."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    statuses = filesystem.listStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths from the JVM as one string, "{a,b}", to avoid four Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].toString().removesuffix(paths[0].getName())
    return f",{joined_paths[1:-1]}".split(f",{parent}")[1:]


def write_json(spark: SparkSession, path: str, note: Any) -> None:
    """Write a small value, such as progress metadata, to ``path`` as JSON."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(note).encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by ``write_json``. Return None if the file is missing or truncated."""
    filesystem, hadoop_path = resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)
