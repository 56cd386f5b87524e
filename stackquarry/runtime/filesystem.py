"""Lightweight metadata operations on any file system that Spark can access."""

from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents, where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the scheme of the file system Spark resolves it to."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_arrow_uri(qualified_path: str) -> str:
    """Convert an unescaped, qualified Hadoop path to a percent-encoded Arrow URI."""
    scheme, _, rest = qualified_path.partition(":")
    rest = rest if rest.startswith("//") else f"//{rest}"
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for tasks that open files directly."""
    return fs.FileSystem.from_uri(to_arrow_uri(qualified_path))


def is_arrow_accessible(qualified_path: str) -> bool:
    """Check whether Arrow can find the file at a qualified Hadoop path. It supports fewer file systems than Spark."""
    try:
        filesystem, path = resolve_arrow_path(qualified_path)
        return filesystem.get_file_info(path).is_file
    except (OSError, ArrowException):
        return False


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails without overwriting if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_start(spark: SparkSession, path: str, n_bytes: int = 1 << 16) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()
