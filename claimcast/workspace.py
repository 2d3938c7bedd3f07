"""Shared storage for intermediate tables, and related file system helpers.

All access goes through the Hadoop FileSystem API, so paths may be local, HDFS or an object store.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scratch: ContextVar["Scratch | None"] = ContextVar(
    "enclosing_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="claimcast-"))
    return configured_dir or sc.getCheckpointDir()


def child(folder: str, *names: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *names])


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared folder."""
    return child(get_shared_folder(spark), "claimcast", f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new unique path if none was given."""
    return str(output_dir) if output_dir else new_folder_path(spark, "output")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the Spark application exits."""
    folder = new_folder_path(spark, "scratch")
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, allows column pruning in later passes, and
    gives the planner size statistics for deciding whether to broadcast it.
    """
    scratch = _current_scratch.get()
    return (
        scratch.store(frame)
        if scratch
        else _write_and_scan(frame, create_scratch_folder(frame.sparkSession))
    )


class Scratch(AbstractContextManager):
    """Like ``materialize``, but the tables are deleted when the ``with`` block exits."""

    def __init__(self):
        self._tables: dict[str, DataFrame] = {}

    def store(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to a scratch table and return a DataFrame that reads it."""
        folder = new_folder_path(frame.sparkSession, "scratch")
        # Register the folder before writing so that partial output from a failed write is cleaned up too.
        self._tables[folder] = frame
        self._tables[folder] = _write_and_scan(frame, folder)
        return self._tables[folder]

    def release(self, df: DataFrame) -> None:
        """Delete a table returned by ``store`` without waiting for the block to exit."""
        for folder in [
            folder for folder, stored_df in self._tables.items() if stored_df is df
        ]:
            fs, path = _get_filesystem_and_path(
                self._tables.pop(folder).sparkSession, folder
            )
            fs.delete(path, True)

    def __exit__(self, *exc_info) -> None:
        for df in list(self._tables.values()):
            self.release(df)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized in the block. Intended for recurring work."""
    with Scratch() as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


class RollingCheckpoint(AbstractContextManager):
    """Retains only the latest checkpoint of an iteratively updated RDD, and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folder = spark, None

    def store(self, rows: RDD) -> None:
        """Eagerly checkpoint ``rows`` to truncate its lineage, then delete the previous checkpoint."""
        rows.checkpoint()
        rows.count()
        self._release()
        self._folder = rows.getCheckpointFile()

    def __exit__(self, *exc_info) -> None:
        self._release()

    def _release(self) -> None:
        if self._folder:
            fs, path = _get_filesystem_and_path(self._spark, self._folder)
            fs.delete(path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def put_bytes(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Write ``content`` to a small file, overwriting any existing file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _write_and_scan(frame: DataFrame, folder: str) -> DataFrame:
    path = child(folder, "rows")
    conf = frame.sparkSession.conf
    # Upstream shuffle files are not needed after the write, so enable cleanup to free disk space.
    cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP) == "false"
    if cleanup_was_disabled:
        conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            conf.set(_SHUFFLE_CLEANUP, "false")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
