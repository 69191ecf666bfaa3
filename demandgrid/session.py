"""SparkSession creation, concurrent action execution and package distribution to executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from demandgrid.sources import storage

_ARCHIVE_NAME = "demandgrid-library.zip"
_MAX_CONCURRENT_ACTIONS = 6
_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "SparkContext was shut down",
)
_distribution_lock = threading.Lock()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("demandgrid").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            return
        package_dir = Path(__file__).parent
        if not package_dir.is_dir():
            # Imported from an archive, which ``--py-files`` has already distributed.
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = storage.join(storage.new_work_dir(spark, "library"), _ARCHIVE_NAME)
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def is_cancellation(error: Exception) -> bool:
    """Return whether ``error`` indicates a cancelled action rather than a failed one."""
    return any(marker in str(error) for marker in _CANCELLATION_MARKERS)
