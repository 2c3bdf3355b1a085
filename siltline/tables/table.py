"""A keyed, partitioned, copy-on-write table of Parquet files."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltline.frames import persisted
from siltline.functions.types import (
    DEFAULT_VALUE,
    conform_to_schema,
    is_additive_change,
    plain,
    widen,
)
from siltline.operators.latest import oldest
from siltline.sources.day_folders import FolderStyle
from siltline.storage import Storage
from siltline.tables import catalog, key_ranges
from siltline.tables.manifest import (
    DATA_FOLDER,
    MANIFEST_FILES,
    STAGING_FOLDER,
    WRITE_PARTITION_COLUMN,
    BatchId,
    Manifest,
    Partition,
    manifest_file,
    new_write_folder,
    partition_of,
    staging_prefix,
    parse_folder_version,
)
from siltline.tables.merging import (
    add_metadata_columns,
    match_keys,
    merge_small_batch,
    merge_versions,
)
from siltline.tables.snapshot import PartitionFilter, Snapshot
from siltline.tables.spec import RETAINED_COMMITS, KEY_RANGE, KeyScope, TableSpec

Properties = Mapping[str, Any]

# An upsert avoids shuffling the existing rows if they take at least this many bytes and the batch
# has at most this many rows, which caps its broadcast key hashes at 40 MB.
LARGE_STORED_BYTES = 1 << 30
SMALL_BATCH_ROWS = 5_000_000

# After a shuffle by key, every task holds rows from every table partition and writes one file for each.
# Above these thresholds, a second shuffle by partition is cheaper than the resulting small files.
MANY_TASKS, MANY_PARTITIONS = 64, 16

# Target size of a key range. A range that reaches twice this size is split on its next rewrite.
KEY_RANGE_BYTES = 128 << 20

# Spark can only split a Parquet file at row group boundaries, so staged files use small row groups.
STAGED_ROW_GROUP_BYTES = 16 << 20

# Paths committed by this run. These are the only committed paths a table ever deletes, once they expire.
_written_in_this_run: set[str] = set()


class Table:
    """Reads and writes one table. Supports concurrent readers and a single writer at a time.

    Every write is one atomic commit and returns the table version. A write with a `batch` ID is skipped if
    that batch is already committed, which makes streaming retries idempotent. The schema evolves automatically:
    new columns are added and conflicting types are widened without rewriting existing data.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.storage = Storage(spark, spec.path)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        keep_commits: int = RETAINED_COMMITS,
    ) -> Table:
        """Open an existing table by path, loading its settings from the manifest."""
        manifest = Manifest.load(Storage(spark, path))
        if manifest is None:
            raise LookupError(f"there is no table at {path}")
        return cls(
            spark, TableSpec(path, name, keep_commits=keep_commits, **manifest.settings)
        )

    # Reading

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, after validating that the stored settings match this spec."""
        settings = self.spec.shared_settings
        manifest = Manifest.load(self.storage) or Manifest(settings)
        if manifest.settings != settings:
            raise ValueError(
                f"{self.spec.path} was written with other settings: {manifest.settings}"
            )
        return Snapshot(self.spark, self.storage, self.spec, manifest)

    @property
    def version(self) -> int:
        """The latest commit version, or 0 before the first commit."""
        return self.snapshot().version

    @property
    def properties(self) -> Properties:
        """The table properties that writers have recorded with their commits."""
        return self.snapshot().manifest.properties

    def read(self, partitions: PartitionFilter | None = None) -> DataFrame:
        """Read the latest snapshot; see `Snapshot.read`."""
        return self.snapshot().read(partitions)

    def expired_paths(self) -> list[str]:
        """List the paths that readers no longer need, for the storage system's own cleanup to delete.

        A run deletes the expired paths that it wrote itself, but never those written by other runs.
        """
        manifest = self.snapshot().manifest
        live = (
            manifest.folders.keys()
            | self._still_read(manifest.replaced, manifest.version).keys()
        )
        on_disk = self._data_folders(f"{DATA_FOLDER}/{WRITE_PARTITION_COLUMN}=*")
        folders = [
            folder
            for folder in on_disk
            if folder not in live and parse_folder_version(folder) <= manifest.version
        ]
        oldest_retained = manifest_file(
            max(manifest.version - self.spec.keep_commits + 1, 0)
        )
        manifests = [
            file
            for file in self.storage.matching(MANIFEST_FILES)
            if file < oldest_retained
        ]
        active_prefix = staging_prefix(manifest.version + 1)
        orphaned = [
            folder
            for folder in self.storage.matching(f"{STAGING_FOLDER}/*")
            if folder < active_prefix
        ]
        return [self.storage.locate(name) for name in folders + manifests + orphaned]

    # Writing

    def check(self, rows: DataFrame) -> None:
        """Fail fast with a clear message if a key, partition or ordering column is missing from `rows`."""
        for role in ("key", "partition_by", "order_by"):
            for name in getattr(self.spec, role):
                if name not in rows.columns:
                    try:
                        rows.select(name)
                    except AnalysisException:
                        raise ValueError(
                            f"{role} column {name!r} is not among {rows.columns}"
                        ) from None

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize `rows` as Parquet in a new staging folder under the table, and delete it on exit.

        Caching would store each task's rows as one block of uncompressed text, many times the input size, and
        fetch the whole block on every pass. Parquet files are split by size and support column pruning.
        """
        folder = f"{staging_prefix(self.version + 1)}-{uuid.uuid4().hex}"
        path = self.storage.locate(folder)
        with ExitStack() as cleanup:
            cleanup.callback(self.storage.remove, folder)
            try:
                rows.write.option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(
                    path, compression="zstd"
                )
            except AnalysisException:
                # Parquet cannot store some columns, such as empty structs, that a later step may still drop.
                staged_df = cleanup.enter_context(persisted(rows))
            else:
                staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
            yield staged_df

    def create(self, template_df: DataFrame) -> int:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        base = self.snapshot()
        return (
            self._publish(base)
            if base.version
            else self._commit(self._prepare(base, template_df)[0], {}, ())
        )

    def upsert(
        self,
        changes_df: DataFrame,
        *,
        batch: BatchId | None = None,
        properties: Properties | None = None,
        counts: Mapping[Partition, int] | None = None,
        redefined: Mapping[str, str] | None = None,
    ) -> int:
        """Merge changes into the table, rewriting only the affected partitions or key ranges.

        The changes are read twice unless per-partition row `counts` are given. `redefined` maps existing columns
        to the incoming columns whose name and type replace theirs, bypassing type widening.
        """
        if not self.spec.key:
            raise ValueError("an upsert needs a table with a key")
        base = self.snapshot()
        if base.manifest.holds(batch):
            return self._publish(base)
        base, source_df = self._prepare(base, changes_df, batch, properties, redefined)
        if not base.manifest.folders:
            return self._write(base, merge_versions(source_df, self.spec), (), counts)

        counts = base.partitions_of(source_df) if counts is None else counts
        affected = self._partitions_concerned(base, source_df, counts)
        replaced = base.folders_in(affected.__contains__)
        if (
            base.size(replaced) >= LARGE_STORED_BYTES
            and sum(counts.values()) <= SMALL_BATCH_ROWS
        ):
            return self._write(
                base,
                merge_small_batch(base.scan(replaced), source_df, self.spec),
                replaced,
            )
        merged_df = merge_versions(
            base.scan(replaced).unionByName(source_df), self.spec
        )
        return self._write(base, merged_df, replaced, affected)

    def append(
        self,
        rows: DataFrame,
        *,
        batch: BatchId | None = None,
        properties: Properties | None = None,
    ) -> int:
        """Append rows without shuffling or deduplicating them. Intended for logs and bulk loads."""
        base = self.snapshot()
        if base.manifest.holds(batch):
            return self._publish(base)
        return self._append(*self._prepare(base, rows, batch, properties))

    def append_unseen(self, rows: DataFrame, *, batch: BatchId | None = None) -> int:
        """Insert the earliest row, by the table's ordering, for each key that is not already in the table."""
        base = self.snapshot()
        if base.manifest.holds(batch):
            return self._publish(base)
        base, source_df = self._prepare(base, rows, batch)
        dedup = partial(
            oldest, key=self.spec.identity, order_by=self.spec.order_by or self.spec.key
        )
        if not base.manifest.folders:
            return self._append(base, dedup(source_df), None)
        with self.staged(source_df) as staged_df:
            affected = self._partitions_concerned(
                base, staged_df, base.partitions_of(staged_df)
            )
            target_df = base.scan(base.folders_in(affected.__contains__))
            return self._append(
                base,
                match_keys(
                    dedup(staged_df), target_df, self.spec.identity, "left_anti"
                ),
                affected,
            )

    def overwrite(
        self,
        rows: DataFrame,
        *,
        partitions: PartitionFilter | None = None,
        batch: BatchId | None = None,
        properties: Properties | None = None,
        redefined: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite the selected partitions (all by default), dropping any that receive no rows.

        The rows must belong to these partitions. In a keyed table, they are deduplicated to one row per record.
        """
        base = self.snapshot()
        if base.manifest.holds(batch):
            return self._publish(base)
        base, source_df = self._prepare(base, rows, batch, properties, redefined)
        base, replaced = _with_manifest_changes(
            base, last_removal=base.version + 1
        ), base.folders_in(partitions)
        if self.spec.key:
            return self._write(
                base, merge_versions(source_df, self.spec), replaced, None
            )
        return self._write(base, source_df, replaced)

    def delete_keys(self, keys: DataFrame) -> int:
        """Delete rows, across all partitions, that match a row of `keys` on all of its columns.

        Only partitions with matching rows are rewritten. If no rows match, nothing is committed.
        """
        base = self.snapshot()
        replaced = base.folders_in(base.partitions_holding(keys).__contains__)
        if not replaced:
            return base.version
        remaining_df = match_keys(base.scan(replaced), keys, keys.columns, "left_anti")
        return self._write(
            _with_manifest_changes(base, last_removal=base.version + 1),
            remaining_df,
            replaced,
        )

    # Write helpers

    def _prepare(
        self,
        base: Snapshot,
        rows: DataFrame,
        batch: BatchId | None = None,
        properties: Properties | None = None,
        redefined: Mapping[str, str] | None = None,
    ) -> tuple[Snapshot, DataFrame]:
        """Return a snapshot with the next commit's schema and metadata, and the rows conformed to that schema."""
        self.check(rows)
        manifest, version, redefined = base.manifest, base.version + 1, redefined or {}
        source_df = add_metadata_columns(rows, self.spec, version)
        existing_fields = [
            source_df.schema[redefined[f.name]] if f.name in redefined else f
            for f in manifest.schema
        ]
        schema = widen(plain(StructType(existing_fields)), plain(source_df.schema))
        new_fields = [
            source_df.schema[name] for name in schema.names[len(existing_fields) :]
        ]
        defaults = {
            f.name: f.metadata[DEFAULT_VALUE]
            for f in new_fields
            if DEFAULT_VALUE in f.metadata
        }

        names_match = schema.names[: len(existing_fields)] == manifest.schema.names
        is_compatible = (
            existing_fields
            and names_match
            and not defaults
            and is_additive_change(manifest.schema, schema)
        )
        updated_snapshot = _with_manifest_changes(
            base,
            schemas=manifest.schemas
            | {max(manifest.schemas) if is_compatible else version: schema},
            defaults=manifest.defaults | defaults,
            batches=manifest.batches | ({batch.writer: batch.number} if batch else {}),
            properties=manifest.properties | dict(properties or {}),
        )
        return updated_snapshot, conform_to_schema(source_df, schema)

    def _partitions_concerned(
        self, base: Snapshot, df: DataFrame, partitions: Collection[Partition]
    ) -> set[Partition]:
        """Return the incoming rows' `partitions`, plus any that already contain their keys if keys are global."""
        if self.spec.key_scope is KeyScope.GLOBAL and self.spec.partition_by:
            return {*partitions, *base.partitions_holding(df.select(*self.spec.key))}
        return set(partitions)

    def _append(
        self,
        base: Snapshot,
        rows: DataFrame,
        shuffled_parts: Collection[Partition] | None = (),
    ) -> int:
        if not (self.spec.name and base.manifest.folders):
            return self._write(base, rows, (), shuffled_parts, adds_folders=True)
        # The catalog allows only one location per partition, so rewrite the affected partitions.
        replaced = base.folders_in(base.partitions_of(rows).__contains__)
        return self._write(
            base, rows.unionByName(base.scan(replaced)), replaced, shuffled_parts
        )

    def _write(
        self,
        base: Snapshot,
        rows: DataFrame,
        replaced: Collection[str],
        shuffled_parts: Collection[Partition] | None = (),
        *,
        adds_folders: bool = False,
    ) -> int:
        """Write rows and commit them in place of the `replaced` folders.

        `shuffled_parts` lists the table partitions whose rows were shuffled across all tasks, or is None if unknown.
        """
        if self.spec.has_key_ranges:
            split_points = self._new_bounds(base, replaced)
            bounds = [*split_points, *(bound for (bound,) in base.manifest.partitions)]
            rows = rows.withColumn(
                KEY_RANGE, key_ranges.assign_key_range(rows, self.spec.key, bounds)
            )
            shuffled_parts = (
                bounds if shuffled_parts is None else [*shuffled_parts, *split_points]
            )
        has_many_tasks = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) > MANY_TASKS
        )
        if (
            self.spec.levels
            and has_many_tasks
            and (shuffled_parts is None or len(shuffled_parts) > MANY_PARTITIONS)
        ):
            rows = rows.hint("rebalance", *self.spec.levels)

        write_folder = new_write_folder(base.version + 1)
        try:
            rows.write.partitionBy(*self.spec.levels).parquet(
                self.storage.locate(write_folder)
            )
            if self.spec.folder_style is FolderStyle.BARE:
                self._strip_level_names(write_folder)
            written = {
                folder: self.storage.size(folder)
                for folder in self._data_folders(write_folder)
            }
            unchanged_partitions = {
                partition_of(folder)
                for folder in base.manifest.folders.keys() - set(replaced)
            }
            if not adds_folders and (
                conflicts := unchanged_partitions & set(map(partition_of, written))
            ):
                raise ValueError(
                    f"rows fall in stored partitions that the write does not cover: {conflicts}"
                )
        except Exception:
            self.storage.remove(write_folder)
            raise
        return self._commit(base, written, replaced)

    def _new_bounds(self, base: Snapshot, replaced: Collection[str]) -> list[str]:
        oversized = [
            folder for folder in replaced if base.size([folder]) >= 2 * KEY_RANGE_BYTES
        ]
        num_ranges = math.ceil(base.size(oversized) / KEY_RANGE_BYTES)
        return (
            key_ranges.sample_range_bounds(
                base.scan(oversized), self.spec.key, num_ranges
            )
            if oversized
            else []
        )

    def _strip_level_names(self, write_folder: str) -> None:
        for depth in reversed(range(len(self.spec.levels))):
            for folder in self.storage.matching(write_folder + "/*=*" * (depth + 1)):
                parent, _, name = folder.rpartition("/")
                self.storage.rename(folder, f"{parent}/{name.partition('=')[2]}")

    def _data_folders(self, write_folder: str) -> list[str]:
        paths = self.storage.matching(write_folder + "/*" * len(self.spec.levels))
        return [
            name for name in paths if not name.endswith(("/_SUCCESS", "/._SUCCESS.crc"))
        ]

    def _commit(
        self, base: Snapshot, written: Mapping[str, int], replaced: Collection[str]
    ) -> int:
        version = base.version + 1
        superseded = base.manifest.replaced | dict.fromkeys(replaced, version)
        folders = {
            folder: size
            for folder, size in base.manifest.folders.items()
            if folder not in superseded
        }
        retained = self._still_read(superseded, version)
        committed = _with_manifest_changes(
            base, version=version, folders=folders | dict(written), replaced=retained
        )
        committed.manifest.save(self.storage)
        _written_in_this_run.update(
            map(self.storage.locate, [*written, manifest_file(version)])
        )
        self._publish(committed)
        for name in [
            *superseded.keys() - retained.keys(),
            manifest_file(version - self.spec.keep_commits),
        ]:
            if self.storage.locate(name) in _written_in_this_run:
                self.storage.remove(name)
                _written_in_this_run.discard(self.storage.locate(name))
        return version

    def _still_read(self, replaced: Mapping[str, int], version: int) -> dict[str, int]:
        return {
            folder: commit
            for folder, commit in replaced.items()
            if commit > version - self.spec.keep_commits + 1
        }

    def _publish(self, snapshot: Snapshot) -> int:
        """Sync the catalog. Also called for replayed batches, in case the first attempt failed at this step."""
        if self.spec.name:
            catalog.publish(snapshot, self.spec.name)
        return snapshot.version


def _with_manifest_changes(snapshot: Snapshot, **changes: Any) -> Snapshot:
    return replace(snapshot, manifest=replace(snapshot.manifest, **changes))
