"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and lets each of its
readers load only the columns that it needs.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bargain_radar.sources.folders import Folder

SMALL_INPUT_BYTES_CONF = "spark.bargain_radar.smallInputBytes"
_DEFAULT_SMALL_INPUT_BYTES = 8 * 1024 * 1024

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bargain-radar-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A temporary folder, deleted by `free` or when its `scratch_scope` or the application ends."""

    def __init__(
        self, spark: SparkSession, label: str, outlives_scope: bool = False
    ) -> None:
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
        )
        self.create()
        scoped_folders = _scoped_folders.get()
        if scoped_folders is None or outlives_scope:
            self.file_system.deleteOnExit(self.hadoop_path)
        else:
            scoped_folders.append(self)

    def free(self) -> None:
        self.file_system.delete(self.hadoop_path, True)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a `ScratchFolder` and return its path."""
    return ScratchFolder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit."""
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scoped_folders:
            folder.free()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source tables of `rows`. Very large if Spark has no statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(
        int(str(relation.stats().sizeInBytes())) for relation in relations.values()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of `rows` is too small for large-data optimizations to pay off."""
    threshold = rows.sparkSession.conf.get(
        SMALL_INPUT_BYTES_CONF, str(_DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(rows) < int(threshold)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `spark` session if given."""
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "table")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measuring(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute a global aggregate in the same pass, returning both."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch tables."""
    path = create_scratch_folder(spark, "table")
    with scratch_scope():
        df = build_df()
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless the input is small enough to recompute cheaply."""
    return rows if is_small(rows) else materialize(rows)
