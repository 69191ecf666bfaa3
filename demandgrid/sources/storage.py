"""Hadoop file system helpers and the shared directory for intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

_shared_root_lock = threading.Lock()


def join(base_path: str, *parts: str) -> str:
    """Join path segments onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in str(path))


def unique_name(prefix: str) -> str:
    """Return a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def get_shared_root(spark: SparkSession) -> str:
    """The folder, readable by every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="demandgrid-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return join(get_shared_root(spark), unique_name(prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Fail fast with a clear ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob under ``base_dir``, which is treated literally."""
    fs, hadoop_path = _locate(spark, join(escape_glob(base_dir), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def resolve_base_dir(spark: SparkSession, path: str) -> str:
    """Return the absolute, URL-encoded form of ``path``, or of its parent if it is a file."""
    fs, hadoop_path = _locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    base_dir = (
        status.getPath() if status.isDirectory() else status.getPath().getParent()
    )
    return base_dir.toUri().getRawPath()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def publish(
    spark: SparkSession, output_dir: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Write ``output_dir/name`` with ``write_fn``, replacing any existing output.

    Existing output stays in place until the new write completes, and is then archived under
    ``output_dir/_replaced``, so neither a failed run nor a mistyped path causes data loss.
    """
    target = join(output_dir, name)
    if not exists(spark, target):
        write_fn(target)
        return target
    version = unique_name(f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}")
    staging_path = join(output_dir, "_drafts", version)
    write_fn(staging_path)
    _rename(spark, target, join(output_dir, "_replaced", version))
    _rename(spark, staging_path, target)
    return target


class OwnFolder:
    """A uniquely named directory owned by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self._spark = spark
        self.path = join(parent_dir, unique_name(prefix))

    @classmethod
    def shared(cls, spark: SparkSession, prefix: str) -> "OwnFolder":
        """Return a directory under the shared root for temporary results."""
        return cls(spark, get_shared_root(spark), prefix)

    def discard(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)
