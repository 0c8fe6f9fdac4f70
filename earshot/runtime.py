"""Spark session setup, shared scratch storage, and lineage truncation that tolerates executor loss."""

import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.errors import InputError

T = TypeVar("T")
R = TypeVar("R")

JOB_THREAD_PREFIX = "earshot-job"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet buffers 100 rows before its first size check.
LARGE_CELL_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the data, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scratch_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)
_cleanup_lock = threading.Lock()
_cleanup_settings: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName("earshot")
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def materialize(df: DataFrame, compression: str | None = None, **options) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back, giving downstream plans size statistics and pruning.

    The table is deleted when it is passed to ``release``, or when its ``scratch_scope`` or the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "table")
    df.write.options(**options).parquet(scratch_dir, compression=compression)
    return _register_scratch_table(
        spark.read.schema(df.schema).parquet(scratch_dir), scratch_dir
    )


def materialize_blocks(df: DataFrame) -> DataFrame:
    """Materialize rows that each hold a numeric block. Unlike a checkpoint, the result can be released."""
    return materialize(df, "none", **LARGE_CELL_OPTIONS)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query in this context finishes, instead of waiting for garbage collection.

    Contexts may be nested or used from multiple threads; the last to exit restores the session's setting.
    """
    with _cleanup_lock:
        previous_settings = _cleanup_settings.setdefault(spark, [])
        previous_settings.append(spark.conf.get(SHUFFLE_CLEANUP_KEY, None))
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if (setting := previous_settings.pop()) is None:
                spark.conf.unset(SHUFFLE_CLEANUP_KEY)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, setting)


def materialize_bucketed(
    df: DataFrame, key: str | list[str], n_buckets: int, **options
) -> DataFrame:
    """Materialize ``df`` as a bucketed table, so joins and aggregations on ``key`` avoid a shuffle."""
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else key
    scratch_dir = new_scratch_path(spark, "table")
    table_name = f"earshot_{uuid.uuid4().hex}"
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    writer.saveAsTable(table_name, "parquet", path=scratch_dir, **options)
    table = spark.table(table_name)
    # Spark reads bucketing metadata only from the catalog. The plan now has it, and DROP leaves the files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return _register_scratch_table(table, scratch_dir)


def _register_scratch_table(table: DataFrame, scratch_dir: str) -> DataFrame:
    fs, path = resolve_hadoop_path(table.sparkSession, scratch_dir)
    fs.deleteOnExit(path)
    _scratch_dirs[table] = scratch_dir
    if (scope_tables := _active_scratch_scope.get()) is not None:
        scope_tables.append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the scratch tables created in this scope on exit, except those passed to the yielded function."""
    parent_tables = _active_scratch_scope.get()
    scope_tables = []

    def retain(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        if parent_tables is not None:
            parent_tables.append(table)
        return table

    token = _active_scratch_scope.set(scope_tables)
    try:
        yield retain
    finally:
        _active_scratch_scope.reset(token)
        release(*scope_tables)


def release(*tables: DataFrame | None) -> None:
    """Delete scratch tables that will not be read again. Non-scratch tables are ignored."""
    for table in tables:
        if table is not None and (scratch_dir := _scratch_dirs.pop(table, None)):
            fs, path = resolve_hadoop_path(table.sparkSession, scratch_dir)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions. Cheaper than a scratch table for numeric blocks."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, work_units: float, least: float, most: float) -> int:
    """Return a task count: one per ``least`` units up to the core count, or more to cap each at ``most`` units."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(cores, math.ceil(work_units / least)), math.ceil(work_units / most)
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` before an explode, so regrouping on that key avoids a shuffle.

    Spark would size partitions from the pre-explode data, so use at least one per core and per input file.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())), key
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int = 4
) -> list[R]:
    """Run an independent Spark job for each item in a thread pool, to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers, thread_name_prefix=JOB_THREAD_PREFIX) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], R]) -> list[R]:
    """Run ``steps`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def run_dense_algebra(spark: SparkSession, func: Callable[[], R]) -> R:
    """Run dense linear algebra on model-sized matrices between Spark jobs.

    NumPy uses all cores and slows down tenfold under CPU contention. Inside ``map_concurrently``,
    ``func`` is therefore submitted as a Spark task, which gives it a dedicated core.
    """
    return (
        run_on_executor(spark, func)
        if threading.current_thread().name.startswith(JOB_THREAD_PREFIX)
        else func()
    )


def run_on_executor(spark: SparkSession, func: Callable[[], R]) -> R:
    """Run a model-sized computation on an executor and return its result to the driver."""

    def run(batches):
        return (pa.record_batch({"result": [pickle.dumps(func())]}) for _ in batches)

    return pickle.loads(
        spark.range(1, numPartitions=1)
        .mapInArrow(run, "result binary")
        .toArrow()[0][0]
        .as_py()
    )
