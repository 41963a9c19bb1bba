"""Session defaults and the shared working folder."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
Result = TypeVar("Result")


def build_session(master: str | None = None, app_name: str = "snaplake", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so that they survive
    the loss of an executor.  When the session names none, the SQL warehouse
    folder (where Spark keeps managed tables, shared storage on a cluster) is
    used instead.
    """
    value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get(WAREHOUSE_CONF, None)
        if not warehouse:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables")
        value = f"{warehouse.rstrip('/')}/_snaplake_work"
    return value.rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the shared folder only when the session names none (local runs, tests)."""
    if not (spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/snaplake/{label}-{uuid.uuid4().hex[:12]}"


def together(steps: Sequence[Callable[[], Result]]) -> list[Result]:
    """Run independent steps side by side, so that small jobs share the cluster; the first error is raised."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: A task may write to that many partitions of a table at once; only with more does it sort its rows first.
WRITE_SETTINGS = {FREE_SHUFFLES_CONF: ("true", "false"), OPEN_FILES_CONF: ("24", "0")}
_lock, _writes, _before = Lock(), Counter(), {}


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, the files that a job shuffled go when the job ends, not when the driver happens to collect its garbage.

    Writes of one session may overlap; after the last one the session's own setting holds again.
    """
    with _lock:
        if not _writes[spark]:
            _before[spark] = {name: spark.conf.get(name, default) for name, (_, default) in WRITE_SETTINGS.items()}
            for name, (value, _) in WRITE_SETTINGS.items():
                spark.conf.set(name, value)
        _writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _writes[spark] -= 1
            if not _writes[spark]:
                del _writes[spark]
                for name, value in _before.pop(spark).items():
                    spark.conf.set(name, value)
