"""Spark session settings, the shared scratch directory and concurrent job submission."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from smeltery.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # If every partition of a dimension fits within this size, a shuffled hash join avoids sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# In local mode, small files are worth splitting and directory listing needs no Spark job.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}
# On a cluster, streaming state may be far larger than executor memory.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_scratch_root: ContextVar[str | None] = ContextVar("scratch_root", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for the warehouse. ``settings`` and the cluster config override the tuning defaults."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (
        _DEFAULTS | (_LOCAL_DEFAULTS if _is_local(spark) else _CLUSTER_DEFAULTS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to two partition directories concurrently, instead of sorting and spilling all its rows.

    A limit already set on the session is preserved. The change is never reverted, since a write that another
    thread has already planned without a sort would then fail.
    """
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(max_writers_key, None) is None:
        # Spark falls back to sorting as soon as the limit is reached, so two writers need a limit of three.
        spark.conf.set(max_writers_key, "3")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that goes when the program ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="smeltery-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{_scratch_root.get() or get_shared_dir(spark)}/smeltery-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a dedicated directory that is deleted when the block exits."""
    with Folder(spark, get_shared_dir(spark)).temporary_subfolder() as root:
        token = _scratch_root.set(root)
        try:
            yield
        finally:
            _scratch_root.reset(token)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small tables don't wait for large ones.

    The jobs inherit the caller's job group and scratch scope. After a failure, jobs that haven't
    started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the given steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
