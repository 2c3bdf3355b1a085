"""Snapshot reads of a table as of a specific commit."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    nullif,
    replace,
    split,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from siltline.frames import create_empty_df, union_all
from siltline.sources.day_folders import FolderStyle
from siltline.storage import Storage
from siltline.tables.key_ranges import assign_key_range
from siltline.tables.manifest import (
    DATA_FOLDER,
    NULL_PARTITION,
    WRITE_PARTITION_COLUMN,
    Manifest,
    Partition,
    partition_of,
    parse_folder_version,
)
from siltline.tables.merging import DELETED, VERSION, match_keys
from siltline.tables.spec import DeletePolicy, KeyScope, MergePolicy, TableSpec

PartitionFilter = Callable[[Partition], bool]


@dataclass(frozen=True)
class Snapshot:
    """A table pinned to one manifest version. Its DataFrames are isolated from later commits."""

    spark: SparkSession
    storage: Storage
    spec: TableSpec
    manifest: Manifest

    @property
    def version(self) -> int:
        """The commit version, or 0 before the first commit."""
        return self.manifest.version

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the table. Partition pruning works as usual; `partition_filter` also skips listing excluded folders."""
        return self._visible(self.scan(self.folders_in(partition_filter)))

    def changes(self, after: int) -> DataFrame:
        """Return the rows written since version `after`, without scanning older folders."""
        return self._visible(
            self.scan(self.folders_since(after)).where(col(VERSION) > after)
        )

    def only_advanced(self, after: int) -> bool:
        """Return whether rows were only inserted or replaced by newer ones since `after`, so `changes` is complete."""
        policies = (
            self.spec.key_scope,
            self.spec.merge_policy,
            self.spec.delete_policy,
        )
        retains_rows = policies == (
            KeyScope.PARTITION,
            MergePolicy.EVENT_TIME,
            DeletePolicy.KEEP,
        )
        return retains_rows and self.manifest.last_removal <= after

    def folders_in(self, partition_filter: PartitionFilter | None) -> list[str]:
        """Return the folders of matching partitions, or all folders if the filter is `None`."""
        return [
            folder
            for folder in self.manifest.folders
            if partition_filter is None or partition_filter(partition_of(folder))
        ]

    def folders_since(self, after: int) -> list[str]:
        """Return the folders written since version `after`."""
        return [
            folder
            for folder in self.manifest.folders
            if parse_folder_version(folder) > after
        ]

    def size(self, folders: Collection[str]) -> int:
        """Return the total size of the folders in bytes."""
        return sum(self.manifest.folders[folder] for folder in folders)

    def partition_for(self, df: DataFrame) -> Column:
        """Return each row's target partition as an array of partition values."""
        if self.spec.has_key_ranges:
            return array(
                assign_key_range(
                    df, self.spec.key, [bound for (bound,) in self.manifest.partitions]
                )
            )
        values = [
            nullif(col(name).cast("string"), lit("")) for name in self.spec.partition_by
        ]
        return array(*values).cast("array<string>")

    def partitions_of(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of `df` per target partition."""
        counts = df.groupBy(self.partition_for(df)).count().collect()
        return {tuple(partition): count for partition, count in counts}

    def partitions_holding(self, keys_df: DataFrame) -> set[Partition]:
        """Return the partitions with a row matching `keys_df` on all its columns. Only those columns are read."""
        return set(
            self.partitions_of(
                match_keys(
                    self.scan(self.manifest.folders),
                    keys_df,
                    keys_df.columns,
                    "left_semi",
                )
            )
        )

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read folders into the current table schema, including tombstones and metadata columns."""
        if not self.version:
            raise LookupError(f"there is no table at {self.spec.path}")
        schemas = self.manifest.schemas
        dfs = [
            self._read_files(group, schemas[version]).selectExpr(
                *self.manifest.columns_from(schemas[version]).values()
            )
            for version, group in self.manifest.by_schema(folders).items()
        ]
        return (
            union_all(dfs) if dfs else create_empty_df(self.spark, self.manifest.schema)
        )

    def _read_files(self, folders: Collection[str], schema: StructType) -> DataFrame:
        paths = map(self.storage.locate, folders)
        partition_columns = self.spec.levels
        if self.spec.folder_style is FolderStyle.NAMED:
            hidden_fields = [
                StructField(name, StringType())
                for name in (WRITE_PARTITION_COLUMN, *partition_columns)
                if name not in schema.names
            ]
            reader = self.spark.read.schema(StructType([*schema, *hidden_fields]))
            return reader.option("basePath", self.storage.locate(DATA_FOLDER)).parquet(
                *paths
            )
        data_reader = self.spark.read.schema(
            StructType([f for f in schema if f.name not in partition_columns])
        )
        partition_exprs = {
            name: _partition_value_from_path(len(partition_columns) - index).cast(
                schema[name].dataType
            )
            for index, name in enumerate(self.spec.partition_by)
        }
        return data_reader.parquet(*paths, recursiveFileLookup=True).withColumns(
            partition_exprs
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.spec.delete_policy is DeletePolicy.HARD:
            df = df.where(~col(DELETED))
        return df.drop(*self.hidden_columns)

    @property
    def hidden_columns(self) -> tuple[str, ...]:
        """The metadata columns hidden from readers."""
        return (
            (VERSION, DELETED)
            if self.spec.delete_policy is DeletePolicy.HARD
            else (VERSION,)
        )


def _partition_value_from_path(levels_up: int) -> Column:
    """Extract the partition value from the folder `levels_up` levels above a row's file.

    The value is decoded twice because it is escaped both as a folder name and as a URL.
    """
    value = element_at(split("_metadata.file_path", "/"), -1 - levels_up)
    for _ in range(2):
        value = url_decode(replace(value, lit("+"), lit("%2B")))
    return nullif(value, lit(NULL_PARTITION))
