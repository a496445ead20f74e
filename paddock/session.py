"""Spark session setup, scoped configuration and shared scratch storage for intermediate results."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paddock.sources.files import OwnedFolder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# The JVM does not JIT-compile larger methods, so Spark should split the generated code for wide projections.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_ROW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every expression triples the time to build the plan for a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A rebuild generates several hundred classes; the default cache size of 100 would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("paddock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="paddock-")


def _scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under the checkpoint directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return f"{(root or _create_local_temp_dir()).rstrip('/')}/paddock"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory, accessible to all executors."""
    return OwnedFolder(spark, _scratch_root(spark), f"{prefix}-").path


_materialized_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("scratch folders")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back, which truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    folder = OwnedFolder(spark, _scratch_root(spark), f"{prefix}-")
    _scoped_folders.get([]).append(folder)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_folders:
            _materialized_folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete what `materialize` wrote in the block. DataFrames created in it must not be used afterwards."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    # Let AQE size the partitions to the data, which it does not do for cached plans by default.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty and can prune from joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a short list of tuples, with size statistics available to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(arrow_table, schema)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
