"""Spark session creation and storage configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every micro-batch of a stream runs the same plans; this keeps the generated code cached for all streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "siltline",
    *,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    metastore_uri: str | None = None,
    storage_settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session.

    If `metastore_uri` is set, tables are registered in that Hive metastore; otherwise they use
    the deployment's configured catalog. `storage_settings` are Hadoop filesystem settings, such
    as `fs.s3a.endpoint`. The library also works with externally created sessions.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    for key, value in (storage_settings or {}).items():
        builder = builder.config(f"spark.hadoop.{key}", value)
    if master:
        builder = builder.master(master)
    if metastore_uri:
        builder = builder.config(
            "spark.hadoop.hive.metastore.uris", metastore_uri
        ).enableHiveSupport()
    return builder.getOrCreate()


def apply_storage_settings(
    spark: SparkSession, settings: Mapping[str, str] | None
) -> None:
    """Apply Hadoop filesystem settings, such as `fs.s3a.endpoint`, to this session's reads and writes."""
    for key, value in (settings or {}).items():
        spark.conf.set(key, value)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit.

    A lock serializes these blocks because a job's streams share a session and would overwrite each other's values.
    """
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)


@contextmanager
def in_own_session(df: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """The rows in a copy of their session with other settings, which no other thread can notice."""
    spark = df.sparkSession
    isolated_spark = df.sparkSession.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - isolated_spark.conf.getAll.items():
        if isolated_spark.conf.isModifiable(key) or not key.startswith("spark."):
            isolated_spark.conf.set(key, value)
    # Dropping a view uncaches its plan, so add a no-op filter to give the view a distinct plan.
    df.where("true").createGlobalTempView(view_name)
    try:
        yield isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
