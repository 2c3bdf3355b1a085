"""Register a table in the catalog so that SQL readers always see a single, complete commit.

Partitions are registered on regular external Parquet tables (backing tables) that point to the active folders.
The catalog updates one partition at a time, so publishing uses a blue-green swap: there are two slots of backing
tables, and the published name is a view over the active slot. A commit updates the inactive slot, then a single
`ALTER VIEW` switches readers to it. Each slot has one backing table per file schema, and the view casts older
schemas to the current one.

Readers do not need this library, and dropping a backing table never deletes data.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from siltline.functions.types import sql_literal, quoted, sql_type
from siltline.tables.manifest import (
    DATA_FOLDER,
    Partition,
    partition_of,
    partition_values,
    parse_folder_version,
)
from siltline.tables.merging import DELETED
from siltline.tables.snapshot import Snapshot

_OWNER_PROPERTY = "siltline.table"
_VERSION_PROPERTY = "siltline.version"
_PARTITIONS_PER_STATEMENT = 200
_BLUE_GREEN_SLOTS = ("a", "b")


@dataclass(frozen=True)
class SyncResult:
    """The partitions added, moved and dropped by a catalog sync, as seen by readers."""

    added: list[Partition] = field(default_factory=list)
    moved: list[Partition] = field(default_factory=list)
    dropped: list[Partition] = field(default_factory=list)


def publish(snapshot: Snapshot, name: str) -> None:
    """Publish a snapshot as `database.table`, creating the database and view if needed.

    Only changed partitions are sent to the catalog. If the call fails partway, readers still see the
    previous commit, and the next call completes the update.
    """
    spark = snapshot.spark
    manifest = snapshot.manifest
    owner = _digest(snapshot.storage.root)
    view = (
        _describe(spark, name)
        if spark.catalog.tableExists(_quote_identifier(name))
        else None
    )
    if view and view["table_properties"].get(_OWNER_PROPERTY) != owner:
        raise ValueError(f"the name {name} belongs to another table")
    active_tables = _parse_backing_tables(view, name)
    if active_tables and _synced_version(spark, active_tables[0]) == snapshot.version:
        return
    if any(len(folders) > 1 for folders in manifest.partitions.values()):
        raise ValueError(
            f"a partition of {snapshot.spec.path} lies in several folders; overwrite it first"
        )
    if not view and (database := name.rpartition(".")[0]):
        create_database(spark, database)

    slot = next(
        slot
        for slot in _BLUE_GREEN_SLOTS
        if not any(table.startswith(f"{name}__{slot}_") for table in active_tables)
    )
    existing_tables = _list_slot_tables(spark, name, slot)
    folders_by_schema = manifest.by_schema(manifest.folders) or {
        max(manifest.schemas): []
    }
    tables = [
        _BackingTable(snapshot, f"{name}__{slot}", version, folders)
        for version, folders in folders_by_schema.items()
    ]
    for table in tables:
        if table.name in existing_tables:
            table.update()
        else:
            table.create()
    query = " UNION ALL ".join(table.query for table in tables)
    if view:
        spark.sql(f"ALTER VIEW {_quote_identifier(name)} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {_quote_identifier(name)} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}') AS {query}"
        )
    for stale_table in existing_tables - {table.name for table in tables}:
        if (
            _describe(spark, stale_table)["table_properties"].get(_OWNER_PROPERTY)
            == owner
        ):
            spark.sql(f"DROP TABLE {_quote_identifier(stale_table)}")


def sync(snapshot: Snapshot, name: str) -> SyncResult:
    """Publish a snapshot and return the resulting partition changes."""
    spark = snapshot.spark
    target_partitions = snapshot.manifest.partitions
    active_tables = (
        list_backing_tables(spark, name)
        if spark.catalog.tableExists(_quote_identifier(name))
        else []
    )
    synced_version = _synced_version(spark, active_tables[0]) if active_tables else 0
    registered = [()] * len(active_tables)
    if active_tables and snapshot.spec.levels:
        registered = [
            partition_values(partition.split("/"))
            for partition in partition_names(spark, name)
        ]
    publish(snapshot, name)
    return SyncResult(
        added=sorted(target_partitions.keys() - registered, key=str),
        moved=[
            p
            for p in registered
            if p in target_partitions
            and parse_folder_version(target_partitions[p][0]) > synced_version
        ],
        dropped=[p for p in registered if p and p not in target_partitions],
    )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f"LOCATION {sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def list_backing_tables(spark: SparkSession, name: str) -> list[str]:
    """Return the external tables that currently back a published view."""
    return _parse_backing_tables(_describe(spark, name), name)


def partition_names(spark: SparkSession, name: str) -> list[str]:
    """Return the partitions registered in the catalog for a published view, e.g. `ts_date=2025-03-01`."""
    return sorted(
        partition
        for table in list_backing_tables(spark, name)
        for partition in _list_partitions(spark, table)
    )


def _quote_identifier(name: str) -> str:
    return ".".join(quoted(part) for part in name.split("."))


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def _describe(spark: SparkSession, name: str) -> dict[str, Any]:
    ((description,),) = spark.sql(
        f"DESCRIBE EXTENDED {_quote_identifier(name)} AS JSON"
    ).collect()
    return {"table_properties": {}} | json.loads(description)


def _synced_version(spark: SparkSession, table: str) -> int:
    return int(_describe(spark, table)["table_properties"][_VERSION_PROPERTY])


def _list_partitions(spark: SparkSession, table: str) -> list[str]:
    return [
        row[0]
        for row in spark.sql(f"SHOW PARTITIONS {_quote_identifier(table)}").collect()
    ]


def _parse_backing_tables(view: dict[str, Any] | None, name: str) -> list[str]:
    pattern = rf"FROM {re.escape(_quote_identifier(name)[:-1])}(__\w+)`"
    return (
        [
            name + suffix
            for suffix in re.findall(pattern, view.get("view_text", ""), re.IGNORECASE)
        ]
        if view
        else []
    )


def _list_slot_tables(spark: SparkSession, name: str, slot: str) -> set[str]:
    database, _, table = name.rpartition(".")
    database_clause = f"IN {_quote_identifier(database)}" if database else ""
    rows = spark.sql(
        f"SHOW TABLES {database_clause} LIKE {sql_literal(f'{table}__{slot}_*')}"
    ).collect()
    return {name + row["tableName"][len(table) :] for row in rows}


class _BackingTable:
    """An external table over the snapshot folders that share a file schema."""

    def __init__(
        self,
        snapshot: Snapshot,
        prefix: str,
        schema_version: int,
        folders: Sequence[str],
    ) -> None:
        self._snapshot = snapshot
        self._sql = snapshot.spark.sql
        self._levels = snapshot.spec.levels
        self._schema = snapshot.manifest.schemas[schema_version]
        self._folders = {partition_of(folder): folder for folder in folders}
        self.name = f"{prefix}_{_digest(snapshot.storage.root, schema_version, self._schema.json())}"
        self._table = _quote_identifier(self.name)

    @property
    def query(self) -> str:
        """The SELECT statement that exposes this table's visible rows and columns in the current schema."""
        columns = self._snapshot.manifest.columns_from(self._schema)
        hidden = self._snapshot.hidden_columns
        select_list = ", ".join(
            expr for name, expr in columns.items() if name not in hidden
        )
        return f"SELECT {select_list} FROM {self._table}" + (
            f" WHERE NOT {DELETED}" if DELETED in hidden else ""
        )

    def create(self) -> None:
        """Create the external table and register all its partitions."""
        types = dict.fromkeys(self._levels, "string") | {
            f.name: sql_type(f.dataType) for f in self._schema
        }
        columns = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in types.items()
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, self._levels))})"
            if self._levels
            else ""
        )
        owner = _digest(self._snapshot.storage.root)
        self._sql(
            f"CREATE TABLE {self._table} ({columns}) USING parquet {partitioning} LOCATION {self._own_location()} "
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}', '{_VERSION_PROPERTY}' = '{self._snapshot.version}')"
        )
        if self._levels:
            self._add(list(self._folders))

    def update(self) -> None:
        """Drop stale partitions and register those written since this table was last synced."""
        spark = self._snapshot.spark
        if self._levels:
            synced_version = _synced_version(spark, self.name)
            registered = {
                partition_values(name.split("/"))
                for name in _list_partitions(spark, self.name)
            }
            unchanged = {
                p
                for p in registered & self._folders.keys()
                if parse_folder_version(self._folders[p]) <= synced_version
            }
            self._alter("DROP", ", ", [self._clause(p) for p in registered - unchanged])
            self._add([p for p in self._folders if p not in unchanged])
        else:
            self._sql(f"ALTER TABLE {self._table} SET LOCATION {self._own_location()}")
        self._sql(
            f"ALTER TABLE {self._table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{self._snapshot.version}')"
        )

    def _add(self, partitions: Sequence[Partition]) -> None:
        self._alter(
            "ADD",
            " ",
            [
                f"{self._clause(p)} LOCATION {self._location(self._folders[p])}"
                for p in partitions
            ],
        )

    def _alter(self, action: str, separator: str, clauses: list[str]) -> None:
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            batch_sql = separator.join(
                clauses[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self._sql(f"ALTER TABLE {self._table} {action} {batch_sql}")

    def _clause(self, partition: Partition) -> str:
        values = (
            "null" if value is None else sql_literal(value) for value in partition
        )
        return f"PARTITION ({', '.join(f'{quoted(name)} = {value}' for name, value in zip(self._levels, values))})"

    def _location(self, folder: str) -> str:
        return sql_literal(self._snapshot.storage.locate(folder))

    def _own_location(self) -> str:
        """Return the table location. Unpartitioned tables use their only folder, or a never-written path if empty."""
        return self._location(
            DATA_FOLDER
            if self._levels
            else self._folders.get((), f"{DATA_FOLDER}/empty")
        )
