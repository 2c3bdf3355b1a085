"""Table configuration."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from enum import StrEnum
from itertools import pairwise
from urllib.parse import urlsplit

from siltline.sources.day_folders import FolderStyle

RETAINED_COMMITS = 10
KEY_RANGE = "_range"


class KeyScope(StrEnum):
    """The scope within which a record key is unique."""

    PARTITION = "partition"
    """Unique per partition: a record that changes on two days has a row in each daily partition."""
    GLOBAL = "global"
    """Unique across the table: an updated record moves to its new partition."""


class MergePolicy(StrEnum):
    """How conflicts between an incoming change and an existing row are resolved."""

    EVENT_TIME = "event_time"
    """Keep the higher ordering value, so late changes cannot overwrite newer data. Ties go to the incoming change."""
    COMMIT_TIME = "commit_time"
    """Always keep the incoming change. Ordering values only rank changes within the same commit."""


class DeletePolicy(StrEnum):
    """How deletes are applied to records."""

    KEEP = "keep"
    """Treat the delete as a regular record version."""
    SOFT = "soft"
    """Keep the row with its last known content and set `_deleted`."""
    HARD = "hard"
    """Replace the row with a hidden tombstone of its key and ordering value, so older changes cannot restore it."""


@dataclass(frozen=True)
class TableSpec:
    """A table's location, partitioning and merge settings.

    Attributes:
        path: The table's root folder, on any Hadoop-compatible file system.
        name: The `database.table` name. If set, the catalog is updated after every commit.
        key: The record key columns, compared with null-safe equality. Not required for log tables.
        order_by: The columns or nested fields that order a key's versions, nulls lowest. End the list
            with the message offset to make the merge result independent of batch boundaries.
        partition_by: The partition columns. Upserts rewrite whole partitions. A keyed table without
            partition columns is partitioned by key range, which is hidden from readers.
        folder_style: Whether partition folders are named `column=value` (Hive style) or by value only.
        delete_when: The SQL predicate that identifies a change as a delete.
        content_when: For soft deletes, the SQL predicate that a change must satisfy to supply content.
        keep_commits: The number of commits for which a snapshot remains readable by running queries.
    """

    path: str
    name: str | None = None
    key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    folder_style: FolderStyle = FolderStyle.NAMED
    key_scope: KeyScope = KeyScope.PARTITION
    merge_policy: MergePolicy = MergePolicy.EVENT_TIME
    delete_policy: DeletePolicy = DeletePolicy.KEEP
    delete_when: str = "op = 'd'"
    content_when: str = "true"
    keep_commits: int = RETAINED_COMMITS

    def __post_init__(self) -> None:
        def set_field(name: str, value: object) -> None:
            object.__setattr__(self, name, value)

        set_field("path", self.path.rstrip("/"))
        for name in ("key", "order_by", "partition_by"):
            columns = getattr(self, name)
            set_field(name, (columns,) if isinstance(columns, str) else tuple(columns))
        set_field("folder_style", FolderStyle(self.folder_style))
        set_field("key_scope", KeyScope(self.key_scope))
        set_field("merge_policy", MergePolicy(self.merge_policy))
        set_field("delete_policy", DeletePolicy(self.delete_policy))
        if self.keep_commits < 1:
            raise ValueError("keep_commits must be at least 1")
        if self.delete_policy is not DeletePolicy.KEEP and not (
            self.key and self.order_by
        ):
            raise ValueError("applying deletes needs a key and an ordering")

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a stored row."""
        if self.key_scope is KeyScope.GLOBAL:
            return self.key
        return tuple(dict.fromkeys(self.partition_by + self.key))

    @property
    def has_key_ranges(self) -> bool:
        """Whether the table is partitioned by key range."""
        return bool(self.key) and not self.partition_by

    @property
    def levels(self) -> tuple[str, ...]:
        """The physical partition columns, one per folder level."""
        return (KEY_RANGE,) if self.has_key_ranges else self.partition_by

    @property
    def shared_settings(self) -> dict[str, str | list[str]]:
        """The settings that all readers and writers of the table must agree on, as JSON values."""
        return {
            name: list(value) if isinstance(value, tuple) else str(value)
            for name, value in asdict(self).items()
            if name not in ("path", "name", "keep_commits")
        }

    @property
    def addressing_columns(self) -> tuple[str, ...]:
        """The top-level key, partition and ordering columns."""
        ordering_columns = tuple(name.split(".")[0] for name in self.order_by)
        return tuple(dict.fromkeys(self.key + self.partition_by + ordering_columns))


def check_disjoint(paths: Iterable[str]) -> None:
    """Raise `ValueError` if any paths are identical or nested, since their writers would conflict."""

    def split_path(path: str) -> list[str]:
        url = urlsplit(path)
        scheme = "" if url.scheme == "file" else url.scheme
        return [
            scheme,
            url.netloc,
            *filter(None, posixpath.normpath(url.path or "/").split("/")),
        ]

    for parent, child in pairwise(sorted(paths, key=split_path)):
        if split_path(child)[: len(split_path(parent))] == split_path(parent):
            raise ValueError(f"paths overlap: {parent} and {child}")
