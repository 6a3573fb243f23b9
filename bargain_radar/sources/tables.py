"""Parquet tables with atomic, idempotent writes that are safe to retry after a failure.

Each write is staged in a hidden folder and committed by renaming it into the table. This requires
a single writer per table and, like Spark's streaming checkpoints, storage with atomic renames.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bargain_radar import schemas
from bargain_radar.operators.ordered import latest_per_key
from bargain_radar.session import run_in_parallel
from bargain_radar.sources.folders import Folder
from bargain_radar.sources.inputs import stream_folder
from bargain_radar.sources.scratch import is_small, materialize

# Without an explicit schema, a table infers it from its files and cannot be read while empty.
Schema = StructType | str | None

# Compact the table once deltas reach this fraction of the base size, or this many merged versions.
_COMPACTION_RATIO = 0.25
_MAX_MERGED_WRITES = 64

# Keys are hashed into this many slots, and each table partition holds a contiguous slot range.
_SLOTS = 1 << 16
_PARTITION_COLUMN = "part"
_MAX_UNSORTED_PARTITIONS = 4


class _Table:
    """Base class for tables stored as one subfolder per committed write."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written_here: set[str] = set()

    def _write(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        staging_folder = self.folder / f"_pending-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_folder.path)
        staging_folder.rename_to(self.folder / name)
        self._written_here.add(name)
        self.schema = self.schema or df.schema

    def _drop_own(self, names: Iterable[str]) -> None:
        """Delete the named subfolders written by this instance, keeping those from other runs."""
        for name in self._written_here.intersection(names):
            stale_folder = self.folder / name
            stale_folder.file_system.delete(stale_folder.hadoop_path, True)
            self._written_here.remove(name)

    def _read(
        self, paths: Sequence[str], discover_partitions: bool = False
    ) -> DataFrame:
        if not self.schema and not paths:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        if not paths:
            empty_df = self.spark.range(0).select(
                F.lit(None).cast(self.schema).alias("row")
            )
            return empty_df.select("row.*")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths, recursiveFileLookup=not discover_partitions)


class AppendTable(_Table):
    """An append-only table whose writes are idempotent per batch ID."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append `df`, unless `batch_id` has already been committed."""
        if not self.has_batch(batch_id):
            self._write(df, f"batch={batch_id}")

    def has_batch(self, batch_id: str) -> bool:
        return (self.folder / f"batch={batch_id}").exists()

    def read(self) -> DataFrame:
        return self._read([self.folder.path] if self.folder.exists() else [])

    def read_batches(self, batch_ids: Iterable[str]) -> DataFrame:
        return self._read(
            [f"{self.folder.path}/batch={batch_id}" for batch_id in batch_ids]
        )

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream rows as they are appended. Requires an explicit schema."""
        return stream_folder(
            self.spark, self.folder.create().path, self.schema, max_batch_bytes
        )

    def drop_own_batches(self, batch_ids: Iterable[str]) -> None:
        self._drop_own(f"batch={batch_id}" for batch_id in batch_ids)


class _VersionedTable(_Table):
    """A table of sequentially numbered versions, where newer versions can supersede older ones."""

    def _versions(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith("version=")]

    def _add_version(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        versions = self._versions()
        next_version = (
            int(versions[-1].removeprefix("version=").split("-")[0]) + 1
            if versions
            else 0
        )
        self._write(df, f"version={next_version:012d}-{label}", partition_by)


class SnapshotTable(_VersionedTable):
    """A table that is overwritten in full. The previous version is retained for active readers."""

    def replace(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, unless `batch_id` wrote the current snapshot."""
        if batch_id is not None and self.last_batch() == batch_id:
            return
        previous_versions = self._versions()
        self._add_version(df, batch_id or "all", partition_by)
        self._drop_own(previous_versions[:-1])

    def last_batch(self) -> str | None:
        """Return the batch ID of the current snapshot, or None if nothing has been written."""
        versions = self._versions()
        return versions[-1].split("-", 1)[1] if versions else None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the previous one if batch `before` wrote the current."""
        versions = self._versions()
        if versions and versions[-1].split("-", 1)[1] == before:
            versions.pop()
        return self._read(
            [f"{self.folder.path}/{name}" for name in versions[-1:]], True
        )


class UpsertTable(_VersionedTable):
    """A merge-on-read table that keeps the latest row per key, ranked by the `order` columns.

    An upsert writes only a delta, and readers deduplicate by key. Upserts are therefore idempotent
    and order-independent, and their cost does not grow with the table.

    Every `compact_after` upserts, the deltas are merged and hash-partitioned by key into partitions
    of about `part_bytes`. A key lookup reads only the matching partitions and any newer deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        schema: StructType | str,
        compact_after: int = 16,
        part_bytes: int = 16 * 1024 * 1024,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.order = list(order)
        self.compact_after = compact_after
        self.part_bytes = part_bytes

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Insert or update rows, unless the last upsert was already written by `batch_id`.

        Rows missing the `order` columns, such as those copied from an older table, rank lowest.
        """
        live_versions = self._live_versions()
        if live_versions != self._live_versions(before=batch_id):
            return
        if live_versions:
            self._tidy_up(live_versions)
        label = f"{batch_id}-upsert" if batch_id else "upsert"
        self._add_version(self.latest(df.to(self.schema)), label)

    def compact(self) -> None:
        """Rewrite the table with one row per key, so that reads do not scan superseded rows."""
        self._merge(self._live_versions(), self._still_needed(self.read()), "all")

    def read(
        self, keys_of: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally restricted to the keys in `keys_of`.

        The last upsert is excluded if it was written by batch `before`.
        """
        versions = self._live_versions(before)
        if keys_of is not None:
            return self.latest(
                semi_join(self._scan(versions, keys_of), keys_of, self.keys)
            )
        full_df = self._scan(versions)
        if len(versions) <= 1:
            return full_df
        if is_small(full_df):
            return self.latest(full_df)
        base_df = self._scan(versions[:1])
        updates_df = self._scan(versions[1:])
        updated_keys_df = _select_join_keys(updates_df, self.keys)
        candidates_df = base_df.join(updated_keys_df, self.keys, "semi").unionByName(
            updates_df
        )
        merged_df = base_df.join(updated_keys_df, self.keys, "anti").unionByName(
            self.latest(candidates_df)
        )
        return merged_df.select(*base_df.columns)

    def latest(self, df: DataFrame) -> DataFrame:
        return (
            latest_per_key(df, self.keys, self.order) if self.order else df.distinct()
        )

    def _slot(self) -> Column:
        key_columns = (F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        return F.pmod(F.xxhash64(*key_columns), F.lit(_SLOTS))

    def _slots_per_part(self, size_bytes: int) -> int:
        return max(_SLOTS * self.part_bytes // max(size_bytes, 1), 1)

    def _still_needed(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(
        self,
        versions: Sequence[str],
        lookup_df: DataFrame | None = None,
        slot_offsets: tuple[float, float] = (0, 0),
    ) -> DataFrame:
        """Scan `versions`, pruning to partitions within `slot_offsets` of a slot in `lookup_df`."""

        @cache
        def get_slots() -> list[int]:
            return sorted(
                row[0] for row in lookup_df.select(self._slot()).distinct().collect()
            )

        def should_scan(start: int, end: float) -> bool:
            return bisect_left(get_slots(), start - slot_offsets[1]) < bisect_left(
                get_slots(), end - slot_offsets[0]
            )

        paths = []
        for name in versions:
            if lookup_df is None or not self._is_in_parts(name):
                paths.append(f"{self.folder.path}/{name}")
            else:
                paths += self._parts(self.folder / name, should_scan)
        return self._read(paths)

    def _is_in_parts(self, version: str) -> bool:
        """Return whether `version` is partitioned. Upserts and backfilled tables are not."""
        if version.endswith("-upsert"):
            return False
        return all(
            name.startswith(f"{_PARTITION_COLUMN}=")
            for name in (self.folder / version).names()
        )

    def _parts(
        self, version: Folder, should_scan: Callable[[int, float], bool]
    ) -> list[str]:
        """Return the paths of the partitions to scan. Each is named after its first slot."""
        start_slots = sorted(
            int(name.removeprefix(f"{_PARTITION_COLUMN}=")) for name in version.names()
        )
        bounds = zip(start_slots, self._part_ends(start_slots))
        return [
            f"{version.path}/{_PARTITION_COLUMN}={start}"
            for start, end in bounds
            if should_scan(start, end)
        ]

    def _part_ends(self, start_slots: list[int]) -> list[int]:
        return [*start_slots[1:], _SLOTS]

    def _tidy_up(self, live_versions: list[str]) -> None:
        (base, *deltas), upserts = live_versions, _filter_upsert_versions(
            live_versions[1:]
        )
        is_merge_due = len(upserts) >= self.compact_after
        if not self._is_in_parts(base):
            if (
                is_merge_due
                or self._size([base]) > _MAX_UNSORTED_PARTITIONS * self.part_bytes
            ):
                self.compact()
        elif is_merge_due:
            has_large_deltas = self._size(deltas) >= _COMPACTION_RATIO * self._size(
                [base]
            )
            if has_large_deltas or len(deltas) - len(upserts) >= _MAX_MERGED_WRITES:
                self.compact()
            else:
                self._merge(upserts, self.latest(self._scan(upserts)), "merged")

    def _merge(self, versions: list[str], df: DataFrame, label: str) -> None:
        """Write `df` to supersede `versions`, which stay readable until the next merge."""
        self._drop_own(set(self._versions()) - set(self._live_versions()))
        slots_per_partition = self._slots_per_part(self._size(versions))
        start_slot = self._slot() - F.pmod(self._slot(), F.lit(slots_per_partition))
        self._add_version(
            df.withColumn(_PARTITION_COLUMN, start_slot).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            label,
            [_PARTITION_COLUMN],
        )

    def _size(self, versions: Sequence[str]) -> int:
        return sum((self.folder / name).size_bytes() for name in versions)

    def _live_versions(self, before: str | None = None) -> list[str]:
        live_versions: list[str] = []
        for name in self._versions():
            if name.endswith("-all"):
                live_versions = []
            elif name.endswith("-merged"):
                live_versions = live_versions[
                    : len(live_versions) - len(_filter_upsert_versions(live_versions))
                ]
            live_versions.append(name)
        return [
            name
            for name in live_versions
            if not before or not name.endswith(f"-{before}-upsert")
        ]


def _filter_upsert_versions(versions: list[str]) -> list[str]:
    return [name for name in versions if name.endswith("-upsert")]


def _select_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys_df = df.select(*keys)
    if not is_small(keys_df):
        keys_df = materialize(keys_df.distinct())
    return F.broadcast(keys_df) if is_small(keys_df) else keys_df


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join on `keys`, broadcasting a small right-side key set to avoid a shuffle."""
    return left_df.join(_select_join_keys(right_df, keys), list(keys), "semi")


def item_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest listing per item, with its source record's position."""
    schema = f"{schemas.ITEMS_SCHEMA}, {schemas.RECORD_POSITION_SCHEMA}"
    return UpsertTable(spark, path, ["item_id"], schemas.RECORD_ORDER, schema)


def lookup_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of the latest statistics per name, with their source record's position."""
    schema = f"{schemas.STATS_SCHEMA}, {schemas.RECORD_POSITION_SCHEMA}"
    return UpsertTable(spark, path, ["clean_name"], schemas.RECORD_ORDER, schema)


def write_snapshots(folder: str, **dfs: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the `SnapshotTable` at `<folder>/<name>` for each DataFrame and read it back.

    Tables with a `utc_day` column are partitioned by it.
    """

    def write_snapshot(name: str, df: DataFrame) -> DataFrame:
        table = SnapshotTable(df.sparkSession, f"{folder}/{name}")
        table.replace(df, partition_by=["utc_day"] if "utc_day" in df.columns else [])
        return table.read()

    return dict(
        zip(
            dfs,
            run_in_parallel(
                *(partial(write_snapshot, *entry) for entry in dfs.items())
            ),
        )
    )
