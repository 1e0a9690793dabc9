"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet only keeps statistics for this encoding; time filters need them to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up checkpoints of unreferenced DataFrames so they don't accumulate in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Readings are 10-100x larger in task memory than in Parquet files.
TASK_INPUT_BYTES = 2 * 2**20
# Above this partition count Spark buffers and spills shuffles, so first grow task size by up to this factor.
_BYPASS_MERGE_THRESHOLD = 200
_TASK_GROWTH = 16

_WRITE_CONFIG = {
    # Shuffle files are no longer needed once the write completes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let each task keep one writer open per day partition instead of sorting its rows by day.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}
_active_writes: dict[SparkSession, tuple[int, ExitStack]] = {}
_ACTIVE_WRITES_LOCK = threading.Lock()

# Materializes a DataFrame for reuse: either :func:`checkpointed` or the function yielded by :func:`scratch`.
Materializer = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/hazeline-{purpose}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot size at runtime.

    An explicit session setting takes precedence. Otherwise use one partition per core, but on a
    cluster at least Spark's default, since the executors may not have started yet.
    """
    key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if configured := spark.conf.get(key, None):
        return int(configured)
    return cores if _is_local(spark) else max(cores, int(spark.conf.get(key)))


def _get_input_bytes(frame: DataFrame) -> int:
    """Return the input size of ``frame`` from Spark's file listing, counting each source once."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        {
            source.relation().sizeInBytes()
            for source in sources
            if source.nodeName() == "LogicalRelation"
        }
    )


def repartition_by_input_size(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``frame`` by ``keys``, scaling the partition count with the size of its input files.

    Adaptive query execution uses compressed sizes and never adds partitions, so it would give a task
    more rows than it can sort in memory.
    """
    target = math.ceil(_get_input_bytes(frame) / TASK_INPUT_BYTES)
    num_partitions = max(
        min(target, _BYPASS_MERGE_THRESHOLD),
        target // _TASK_GROWTH,
        get_shuffle_partitions(frame.sparkSession),
    )
    return frame.repartition(num_partitions, *keys)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply the table write settings, restoring the previous values when the last concurrent write ends."""
    with _ACTIVE_WRITES_LOCK:
        ref_count, exit_stack = _active_writes.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(settings(spark, _WRITE_CONFIG))
        _active_writes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            ref_count, exit_stack = _active_writes.pop(spark)
            if ref_count > 1:
                _active_writes[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet files under the shared directory.

    The files are deleted on exit. Parquet compresses by column, whereas a checkpoint repeats every
    string in every row.
    """
    scratch_dir = new_work_folder(spark, "scratch")

    def materialize(frame: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with writing(frame.sparkSession):
            frame.write.parquet(path, compression="zstd")
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
