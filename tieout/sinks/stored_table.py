"""A merge-on-read Parquet table that supports atomic upserts and deletes by key.

Partition overwrite cannot clear a scope that no longer has rows, and a failure partway through
leaves a mix of old and new data. Here each write goes to a new directory that becomes visible only
once its commit record exists::

    rows/write=000000003/    the rows added by write 3
    keys/write=000000003/    the keys whose earlier rows it replaces
    commits/000000003.json   the writes that now make up the table, and the writer's progress

The cost of a write is proportional to the rows it touches, and files are never deleted or modified.
Compaction is tiered: whenever eight consecutive directories hold the same number of changes, they
are merged into one, so the number of directories a reader opens grows logarithmically with the
number of changes. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull
from pyspark.sql.types import StructType

from tieout.files import SharedFolder
from tieout.operators.joins import broadcast_if_small, lookup

# Derived partition columns that bucket ids by range: name -> (source column, SQL expression).
SHARDS = {
    "business_shard": ("business_id", "pmod(business_id div 1000, 256)"),
    "line_shard": ("line_id", "pmod(line_id div 1000000, 4096)"),
}

_FOLDERS_PER_MERGE = 8


def scope_partition_columns(scope: Sequence[str]) -> list[str]:
    """Return the partition columns that enable partition pruning when reading by scope."""
    partition_by_column = {"tax_period": "tax_period", "business_id": "business_shard"}
    return [
        partition
        for column, partition in partition_by_column.items()
        if column in scope
    ]


@dataclass(frozen=True)
class _Commit:
    """A snapshot of the table's metadata as of one commit."""

    row_writes: list[str]
    key_writes: list[str]
    key: list[str]
    partition_by: list[str]
    progress: dict
    schema: dict
    changes: int = 0


class StoredTable:
    """The table at ``path``, which need not exist yet.

    Methods that write rows return them as read back from storage. Extra keyword arguments to a
    write are committed atomically with it and exposed through :meth:`progress`.

    Args:
        key: the upsert key columns, which need not be unique. Without a key, each replacement
            overwrites the whole table. Not required for reading.
        partition_by: columns or ``SHARDS`` names to partition by, enabling partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._folder = SharedFolder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit() is not None

    def progress(self) -> dict:
        """Return the writer's progress metadata, such as the last batch or month processed."""
        commit = self._last_commit()
        return commit.progress if commit else {}

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` or a later batch has been committed."""
        last_batch = self.progress().get("batch")
        return last_batch is not None and last_batch >= batch

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commit = self._existing_commit()
        return self._live_rows(commit, commit.row_writes, {})

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys`` on all its columns, using a null-safe semi join.

        Partitions that cannot contain a match are pruned. A small ``keys`` DataFrame is broadcast
        to avoid a shuffle.
        """
        commit = self._existing_commit()
        keys = broadcast_if_small(keys.distinct())
        partition_filters = {}
        if partition_cols := _derivable_partition_columns(
            commit.partition_by, keys.columns
        ):
            partition_values = (
                _with_shard_columns(keys, partition_cols)
                .agg(*map(collect_set, partition_cols))
                .first()
            )
            partition_filters = {
                c: col(c).isin(values) | isnull(c)
                for c, values in zip(partition_cols, partition_values)
            }
        rows = self._live_rows(commit, commit.row_writes, partition_filters)
        return lookup(rows, keys, keys.columns, "left_semi")

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, **progress
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same keys. Idempotent.

        ``keys`` may list additional keys whose stored rows are deleted.
        """
        base_commit = self._commit_to_build_on()
        if base_commit is None or not self.key:
            return self.overwrite(rows, **progress)
        write_id, written_df = self._write(rows)
        replaced_keys_df = written_df.select(*self.key)
        if keys is not None:
            replaced_keys_df = replaced_keys_df.union(keys.select(*self.key))
        self._write_keys(replaced_keys_df, write_id)
        self._add_change(
            base_commit, write_id, [*base_commit.key_writes, write_id], rows, progress
        )
        return written_df

    def remove(self, keys: DataFrame) -> None:
        """Delete all rows with the given keys."""
        self.replace(self.read().where("false"), keys)

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append ``rows``, unless ``batch`` has already been committed."""
        if self.has_batch(batch):
            return rows
        base_commit = self._commit_to_build_on()
        if base_commit is None:
            return self.overwrite(rows, batch=batch)
        write_id, written_df = self._write(rows)
        self._add_change(
            base_commit, write_id, base_commit.key_writes, rows, {"batch": batch}
        )
        return written_df

    def overwrite(self, rows: DataFrame, **progress) -> DataFrame:
        """Overwrite the whole table with ``rows``."""
        write_id, written_df = self._write(rows)
        self._commit([write_id], [], rows, progress)
        return written_df

    def compact(self) -> DataFrame:
        """Compact the table into a single write, so that reading it needs no join."""
        rows, commit = self.read(), self._last_commit()
        return StoredTable(
            self.spark, self.path, commit.key, commit.partition_by
        ).overwrite(rows)

    def _write(self, rows: DataFrame) -> tuple[str, DataFrame]:
        # Write ids are never reused, so orphan files from a failed run stay unreferenced.
        last_write_dir = self._folder.last_name("rows/write=*") or "write=0"
        write_id = f"{int(last_write_dir.removeprefix('write=')) + 1:09d}"
        writer = _with_shard_columns(rows, self.partition_by).write.partitionBy(
            *self.partition_by
        )
        writer.parquet(f"{self.path}/rows/write={write_id}")
        written_df = self._scan("rows", [write_id], rows.schema, self.partition_by)
        return write_id, written_df.select(*rows.columns)

    def _write_keys(self, keys: DataFrame, write_id: str) -> None:
        partition_cols = _derivable_partition_columns(self.partition_by, self.key)
        if set(partition_cols) >= set(self.key):
            # Spark requires a non-partition column, and so few keys don't need partitioning.
            partition_cols = [name for name in partition_cols if name in SHARDS]
        writer = _with_shard_columns(keys.distinct(), partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.path}/keys/write={write_id}")

    def _add_change(
        self,
        base_commit: _Commit,
        write_id: str,
        key_writes: list[str],
        rows: DataFrame,
        progress: dict,
    ) -> None:
        num_changes = base_commit.changes + 1
        self._commit(
            [*base_commit.row_writes, write_id], key_writes, rows, progress, num_changes
        )
        # Compaction cascades across tiers: the 8th change merges 8 directories, the 64th merges 15.
        merge_count = 1
        while num_changes % _FOLDERS_PER_MERGE == 0:
            merge_count = merge_count + _FOLDERS_PER_MERGE - 1
            num_changes = num_changes // _FOLDERS_PER_MERGE
        if merge_count > 1:
            self._merge_last(merge_count)

    def _merge_last(self, count: int) -> None:
        commit = self._existing_commit()
        older_writes = commit.row_writes[:-count]
        recent_writes = commit.row_writes[-count:]
        write_id, rows = self._write(self._live_rows(commit, recent_writes, {}))
        key_writes = [name for name in commit.key_writes if name in older_writes]
        if key_writes != commit.key_writes:
            self._write_keys(
                self._replaced_keys(commit, recent_writes, {}).select(*self.key),
                write_id,
            )
            key_writes.append(write_id)
        self._commit([*older_writes, write_id], key_writes, rows, {}, commit.changes)

    def _live_rows(
        self,
        commit: _Commit,
        write_ids: list[str],
        partition_filters: dict[str, Column],
    ) -> DataFrame:
        """Read the given latest writes, applying partition filters and dropping superseded rows."""
        schema = StructType.fromJson(commit.schema)
        rows = self._scan("rows", write_ids, schema, commit.partition_by)
        for condition in partition_filters.values():
            rows = rows.where(condition)
        if set(write_ids) & set(commit.key_writes):
            replaced_keys_df = self._replaced_keys(commit, write_ids, partition_filters)
            rows = lookup(rows, replaced_keys_df, commit.key, "left").where(
                "write >= nvl(replaced_by, 0)"
            )
        return rows.select(*schema.names)

    def _replaced_keys(
        self,
        commit: _Commit,
        write_ids: list[str],
        partition_filters: dict[str, Column],
    ) -> DataFrame:
        write_ids = [name for name in commit.key_writes if name in write_ids]
        keys = self._scan(
            "keys", write_ids, StructType.fromJson(commit.schema), commit.partition_by
        )
        for name in _derivable_partition_columns(list(partition_filters), commit.key):
            keys = keys.where(partition_filters[name])
        return keys.groupBy(*commit.key).agg(F.max("write").alias("replaced_by"))

    def _commit(
        self,
        row_writes: list[str],
        key_writes: list[str],
        rows: DataFrame,
        progress: dict,
        num_changes: int = 0,
    ) -> None:
        metadata = (
            self.key,
            self.partition_by,
            self.progress() | progress,
            rows.schema.jsonValue(),
        )
        commit = _Commit(row_writes, key_writes, *metadata, num_changes)
        self._folder.create(
            f"commits/{row_writes[-1]}.json", json.dumps(asdict(commit)).encode()
        )

    def _last_commit(self) -> _Commit | None:
        name = self._folder.last_name("commits/*.json")
        return (
            _Commit(**json.loads(self._folder.read(f"commits/{name}")))
            if name
            else None
        )

    def _existing_commit(self) -> _Commit:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return commit

    def _commit_to_build_on(self) -> _Commit | None:
        commit = self._last_commit()
        if commit and (commit.key, commit.partition_by) != (
            self.key,
            self.partition_by,
        ):
            raise ValueError(f"{self.path} was stored with another key or partitioning")
        return commit

    def _scan(
        self,
        subdir: str,
        write_ids: list[str],
        schema: StructType,
        partition_by: list[str],
    ) -> DataFrame:
        schema = StructType(list(schema))
        for name in ["write", *filter(SHARDS.get, partition_by)]:
            schema.add(name, "long")
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{subdir}")
            .parquet(
                *(f"{self.path}/{subdir}/write={write_id}" for write_id in write_ids)
            )
        )


def _derivable_partition_columns(
    partition_cols: list[str], columns: Sequence[str]
) -> list[str]:
    """Return the partition columns whose values can be derived from ``columns``."""
    return [name for name in partition_cols if SHARDS.get(name, [name])[0] in columns]


def _with_shard_columns(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    shard_cols = {
        name: expr(SHARDS[name][1]) for name in partition_cols if name in SHARDS
    }
    return rows.withColumns(shard_cols) if shard_cols else rows
