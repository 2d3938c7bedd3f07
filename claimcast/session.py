"""Helpers for creating a SparkSession, running concurrent jobs and shipping the package to executors."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from claimcast import workspace

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 10

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(app_name: str = "claimcast") -> SparkSession:
    """Get or create a session with the recommended settings; master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on each item in a thread pool so the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap per item: each wrapper holds one copy of the caller's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so that tasks can import it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        archive_path = workspace.child(
            workspace.create_scratch_folder(spark), f"claimcast-{uuid.uuid4().hex}.zip"
        )
        workspace.put_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
