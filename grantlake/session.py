"""Spark session helpers and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# By default Parquet buffers at least 100 rows before a size check, too many for file-sized rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

# Without its native library, Hadoop spawns a chmod process for every local file it creates.
_VFORK_JAVA_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Unless capped by this setting, Spark lists a landing zone with one task per folder.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_DEFAULTS = {
    "spark.driver.defaultJavaOptions": _VFORK_JAVA_OPTION,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("grantlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()
    if is_local(spark) and _LISTING_PARALLELISM_KEY not in spark.conf.getAll:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus overrides, leaving ``spark`` as is."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in {**dict(inherited_conf), **overrides}.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_partition_count(stored_df: DataFrame) -> int:
    """Return the number of partitions of a stored table or checkpoint, without scanning it."""
    return stored_df.rdd.getNumPartitions()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[T]:
    """Run independent Spark actions concurrently and yield their results in input order.

    When iteration reaches a failed action, the others' running jobs are cancelled and its error is
    re-raised.
    """
    job_tag = uuid.uuid4().hex

    def run_with_tag(action: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        try:
            yield from (future.result() for future in futures)
        except BaseException:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            raise


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder, which a cluster's executors could
    not see.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="grantlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that downstream reads benefit from column pruning.

    Unlike `materialize`, this also gives Spark accurate size statistics, so it can broadcast a
    small result in joins. Set ``bulky`` if rows contain whole pages or files.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.options(**(LARGE_ROW_PARQUET_OPTIONS if bulky else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
