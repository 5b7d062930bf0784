"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.filesystem import Folder

DEFAULT_SPARK_CONF = {
    # Numeric overflow must fail the load.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins from runtime statistics and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs well over a hundred stages; these settings reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing ten years of monthly partitions on the driver is faster than scheduling a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# During a sort, a staged row takes about 30 times as much space as it does in Parquet.
MAX_SPLIT_BYTES = 16 << 20
# A task that writes fewer partitions than this uses concurrent writers instead of sorting its rows.
OPEN_FILES_PER_TASK = 4

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Per-session stack of the settings saved on entry to each active ``small_sorts`` context.
_saved_settings: dict[SparkSession, list[dict[str, str]]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the warehouse defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName("salesmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_sorts(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size so that tasks planned in this context can sort in memory.

    Contexts may overlap, including across threads; the last to exit restores the original settings.
    """
    with _settings_lock:
        current_split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        overrides = {
            _SPLIT_SETTING: min(current_split_bytes, MAX_SPLIT_BYTES),
            _OPEN_FILES_SETTING: max(
                int(spark.conf.get(_OPEN_FILES_SETTING)), OPEN_FILES_PER_TASK
            ),
        }
        _saved_settings.setdefault(spark, []).append(
            {n: spark.conf.get(n) for n in overrides}
        )
        for name, value in overrides.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in _saved_settings[spark].pop().items():
                spark.conf.set(name, value)
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new temporary path accessible to all executors. It is deleted when Spark exits."""
    scratch_root = Folder(spark, f"{get_shared_dir(spark)}/salesmart")
    return scratch_root.new_temporary_child(prefix)


def get_shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, prefix)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Results are returned in the order of ``actions``. A failure is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
