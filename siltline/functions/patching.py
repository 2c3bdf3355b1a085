"""Editing a JSON document at dotted paths, which no built-in function can do."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with the function, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRUNCATE, SET, REMOVE = 0, 1, 2
"""The kinds of edits, in the order in which those of one update apply."""

# An edit that would pad an array with more nulls than this fails the job, rather than exhaust an executor's memory.
_MAX_PADDING = 20_000_000
_DOCUMENTS_PER_BATCH = 1000


def patch_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted rows into one `document` per `key`, holding only one document and one edit at a time.

    A key's first row has its document as the `value`. Each further row is an edit: an `action`, a `path`, a `size`
    and the JSON text `value`.
    """
    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
    )
    documents = (
        {"key": key, "document": apply_edits(next(rows)["value"], rows)}
        for key, rows in groups
    )
    while some := list(islice(documents, _DOCUMENTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(
            some, pa.schema({"key": pa.string(), "document": pa.string()})
        )


def apply_edits(text: str, edits: Iterable[dict]) -> str:
    """Apply edits in order. An edit whose path leads nowhere does nothing; a set creates its parents."""
    document = json.loads(text)
    for edit in edits:
        parts = edit["path"].split(".")
        if edit["action"] == SET:
            document = _set_at_path(document, parts, json.loads(edit["value"]))
        elif edit["action"] == TRUNCATE:
            if isinstance(array := _get_at_path(document, parts), list):
                del array[edit["size"] :]
        elif isinstance(parent := _get_at_path(document, parts[:-1]), dict):
            parent.pop(parts[-1], None)
        elif _get_at_path(parent, parts[-1:]) is not None:
            parent[int(parts[-1])] = None
    return json.dumps(document)


def _is_array_index(part: str) -> bool:
    return part.isascii() and part.isdigit()


def _get_at_path(node: Any, parts: list[str]) -> Any:
    for part in parts:
        if isinstance(node, list):
            node = (
                node[int(part)]
                if _is_array_index(part) and int(part) < len(node)
                else None
            )
        else:
            node = node.get(part) if isinstance(node, dict) else None
    return node


def _set_at_path(node: Any, parts: list[str], value: Any) -> Any:
    if not parts:
        return value
    part = parts[0]
    if node is None:
        node = [] if _is_array_index(part) else {}
    if isinstance(node, dict):
        node[part] = _set_at_path(node.get(part), parts[1:], value)
    elif isinstance(node, list) and _is_array_index(part):
        if int(part) - len(node) > _MAX_PADDING:
            raise ValueError(
                f"setting position {part} would pad an array with more than {_MAX_PADDING} nulls"
            )
        node.extend([None] * (int(part) + 1 - len(node)))
        node[int(part)] = _set_at_path(node[int(part)], parts[1:], value)
    return node
