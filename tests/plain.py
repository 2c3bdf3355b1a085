"""Pure Python reference implementations used to verify the library's Spark results."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq


def read_feed(data_dir: str, name: str, columns: list[str] | None = None) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet"), columns=columns).to_pylist()


def document(text: str | None) -> dict | None:
    """Parse `text` as a JSON object, returning None if it is invalid JSON or not an object."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def value_if_type(value: Any, expected_type: type) -> Any:
    return value if type(value) is expected_type else None


def json_kind(value: Any) -> str:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return json_types.get(type(value), "null")


def nulls_first_key(*values: Any) -> tuple:
    """Return a sort key that orders None before all other values."""
    return tuple((value is not None, value) for value in values)


def group_rows(
    rows: Iterable[Any], key: Callable[[Any], Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def epoch_ms_to_date(epoch_ms: int) -> date:
    return date(1970, 1, 1) + timedelta(days=epoch_ms // 86_400_000)
