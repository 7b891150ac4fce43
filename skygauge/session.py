"""Spark session setup and management of intermediate data in shared storage."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skygauge.sources.files import Location, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few years of monthly partitions in a commit is not worth a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PACKAGE_ARCHIVE = "skygauge-modules.zip"

_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("skygauge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks, taken from the shuffle partition count.

    The current core count is unreliable: with dynamic allocation, a cluster starts with very few.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a folder that goes with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or _strip_scheme(configured_dir) in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="skygauge-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[-1].strip("/") + "/"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared folder and read it back.

    Prefer this to :func:`checkpoint_dataframe` for large results and long loops. Later steps get
    column pruning and accurate size statistics, whereas a checkpoint propagates a size estimate
    that grows with every join.
    """
    return _write_and_read_back(frame, new_work_folder(frame.sparkSession, "step"))


def _write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class IntermediateTables:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    With ``free_shuffles``, a step's shuffle files are deleted as soon as its table is written to the
    shared folder, so peak disk usage is that of the largest step, not the sum of all steps. This
    overrides a session setting during each write, so jobs that run concurrently should disable it.
    """

    def __init__(self, free_shuffles: bool = True):
        self._settings = _SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*self._folders)

    def write(self, frame: DataFrame) -> DataFrame:
        """Like :func:`materialize_to_parquet`, but the table is deleted when the block exits."""
        spark = frame.sparkSession
        folder = ScratchFolder(Location(spark, get_shared_folder(spark)), "step")
        with session_settings(spark, self._settings):
            table = _write_and_read_back(frame, folder.path)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup because the job's result depends on it."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that no later step reads."""
        for table in tables:
            self._folders.pop(table).remove()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, for jobs whose tasks run its Python code."""
    sc = spark.sparkContext
    if any(path.endswith(_PACKAGE_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    target = Location(spark, new_work_folder(spark, "code")) / _PACKAGE_ARCHIVE
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.path)


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block that reads it more than once."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark actions concurrently so that small ones don't leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
