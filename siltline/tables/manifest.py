"""Manifests that track a table's active data folders.

Spark cannot replace multiple Parquet partitions atomically, and a job that fails while overwriting them loses
data. Each write therefore goes to a new folder and is committed by a small JSON manifest listing the active
folders. The latest manifest defines the table's current state.

    orders/_manifests/00000002.json
    orders/_data/_write=00000001-3f9a1c2e/ts_date=2025-03-01/part-....parquet
    orders/_data/_write=00000002-b07d44e1/ts_date=2025-03-02/part-....parquet

Spark's readers skip `_data`, so a plain Parquet read of `orders` fails instead of including superseded rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql.types import StructType

from siltline.functions.types import conversion, quoted, sql_type
from siltline.storage import Storage

DATA_FOLDER = "_data"
STAGING_FOLDER = "_staging"
WRITE_PARTITION_COLUMN = "_write"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MANIFEST_FILES = "_manifests/[0-9]*.json"

Partition = tuple[str | None, ...]
"""Partition values as strings, one per folder level. An unpartitioned table has the single partition `()`."""


class BatchId(NamedTuple):
    """A writer ID and monotonically increasing batch number, used to detect replayed writes."""

    writer: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """The state of a table at one version.

    Attributes:
        settings: Table settings that readers and subsequent writers must agree on.
        version: The number of commits so far.
        schemas: File schemas, keyed by the first version that wrote them. The latest is the table schema. Column
            positions are stable, so older files are read with their original schema and converted.
        defaults: Non-null SQL default values for columns missing from older files.
        folders: The size in bytes of each active folder.
        replaced: Superseded folders that running queries may still read, mapped to the version that replaced them.
        last_removal: The latest version that may have removed rows without replacing them with newer ones.
        batches: The last committed batch number for each writer.
        properties: Job state persisted across commits, such as read offsets.
    """

    settings: dict[str, Any]
    version: int = 0
    schemas: dict[int, StructType] = field(default_factory=dict)
    defaults: dict[str, str] = field(default_factory=dict)
    folders: dict[str, int] = field(default_factory=dict)
    replaced: dict[str, int] = field(default_factory=dict)
    last_removal: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, storage: Storage) -> Manifest | None:
        """Load the table's latest manifest, or return `None` if there is none."""
        if not (file := storage.last_matching(MANIFEST_FILES)):
            return None
        payload = json.loads(storage.read_text(file))
        schemas = {
            int(version): StructType.fromJson(schema)
            for version, schema in payload["schemas"].items()
        }
        return cls(**payload | {"schemas": schemas})

    def save(self, storage: Storage) -> None:
        """Commit the manifest. Raises `FileExistsError` if a concurrent commit of this version is detected."""
        payload = {f.name: getattr(self, f.name) for f in fields(self)}
        schemas = {
            version: schema.jsonValue() for version, schema in self.schemas.items()
        }
        storage.publish(
            manifest_file(self.version),
            json.dumps(payload | {"schemas": schemas}).encode(),
        )

    @property
    def schema(self) -> StructType:
        """The current table schema."""
        return self.schemas[max(self.schemas)] if self.schemas else StructType()

    @property
    def partitions(self) -> dict[Partition, list[str]]:
        """The active folders, grouped by partition."""
        grouped: dict[Partition, list[str]] = {}
        for folder in self.folders:
            grouped.setdefault(partition_of(folder), []).append(folder)
        return grouped

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)

    def by_schema(self, folders: Iterable[str]) -> dict[int, list[str]]:
        """Group folders by schema version."""
        grouped: dict[int, list[str]] = {}
        for folder in folders:
            grouped.setdefault(
                max(
                    version
                    for version in self.schemas
                    if version <= parse_folder_version(folder)
                ),
                [],
            ).append(folder)
        return grouped

    def columns_from(self, file_schema: StructType) -> dict[str, str]:
        """Return a SQL expression per column that converts `file_schema` to the current table schema."""
        existing = [
            conversion(quoted(old.name), old.dataType, new.dataType)
            for old, new in zip(file_schema, self.schema)
        ]
        added = [
            f"CAST({self.defaults.get(new.name, 'NULL')} AS {sql_type(new.dataType)})"
            for new in self.schema.fields[len(file_schema) :]
        ]
        return {
            name: f"{expr} AS {quoted(name)}"
            for name, expr in zip(self.schema.names, existing + added, strict=True)
        }


def manifest_file(version: int) -> str:
    """Return the relative path of a version's manifest."""
    return f"_manifests/{version:08d}.json"


def new_write_folder(version: int) -> str:
    """Generate a unique folder path for one attempt to write a version."""
    return (
        f"{DATA_FOLDER}/{WRITE_PARTITION_COLUMN}={version:08d}-{uuid.uuid4().hex[:8]}"
    )


def staging_prefix(version: int) -> str:
    """Return the path prefix of a version's staging folders."""
    return f"{STAGING_FOLDER}/{version:08d}"


def parse_folder_version(folder: str) -> int:
    """Parse the commit version from a data folder path."""
    return int(
        folder.removeprefix(f"{DATA_FOLDER}/{WRITE_PARTITION_COLUMN}=").partition("-")[
            0
        ]
    )


def partition_values(levels: list[str]) -> Partition:
    """Parse partition values from path segments of the form `column=value` or `value`."""
    values = (unquote(level.rpartition("=")[2]) for level in levels)
    return tuple(None if value == NULL_PARTITION else value for value in values)


def partition_of(folder: str) -> Partition:
    """Return the partition that a data folder belongs to."""
    return partition_values(folder.split("/")[2:])
