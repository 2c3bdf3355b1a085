"""Load a topic's registered schemas from a schema registry service or a table that mirrors one."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache
from typing import Any
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siltline.sources.avro_schemas import AvroType, parse_schema

_TIMEOUT_SECONDS = 30


@dataclass(frozen=True)
class SchemaVersion:
    """A schema version registered under a subject."""

    schema_id: int
    version: int
    schema: AvroType


def registered_versions(
    spark: SparkSession, registry: str, subject: str
) -> list[SchemaVersion]:
    """Return a subject's schema versions, oldest first. `registry` is a service URL or a Parquet table path."""
    if registry.startswith(("http://", "https://")):
        versions = _fetch_versions_from_service(registry, subject)
    else:
        versions = _read_versions_from_table(spark.read.parquet(registry), subject)
    if not versions:
        raise LookupError(f"the registry has no subject {subject!r}")
    return sorted(versions, key=lambda entry: entry.version)


def _read_versions_from_table(registry: DataFrame, subject: str) -> list[SchemaVersion]:
    rows = (
        registry.where(col("subject") == subject)
        .select("schema_id", "version", "schema_text")
        .collect()
    )
    return [
        SchemaVersion(schema_id, version, parse_schema(schema_json))
        for schema_id, version, schema_json in rows
    ]


def _fetch_versions_from_service(url: str, subject: str) -> list[SchemaVersion]:
    versions_url = f"{url.rstrip('/')}/subjects/{quote(subject, safe='')}/versions"
    return [
        _fetch_version(f"{versions_url}/{version}")
        for version in _get_json(versions_url)
    ]


@cache
def _fetch_version(url: str) -> SchemaVersion:
    """Fetch a schema version. Results are cached because registered versions are immutable."""
    entry = _get_json(url)
    return SchemaVersion(entry["id"], entry["version"], parse_schema(entry["schema"]))


def _get_json(url: str) -> Any:
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)
