"""Batch jobs that load document CDC envelopes into bronze tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import MapType, StructType

from siltline.frames import persisted
from siltline.functions import json_values as js
from siltline.functions.times import midnight_ms
from siltline.jobs.loading import (
    LoadConfig,
    Loader,
    load_batch,
    quarantine_new_messages,
)
from siltline.operators.envelopes import is_delete, unwrap_documents, values_as_map
from siltline.operators.latest import get_latest_records
from siltline.operators.rejects import accepted, mark_rejected, rejected
from siltline.session import apply_storage_settings
from siltline.sources.landing import (
    CORRUPT_RECORD_COLUMN,
    group_folders_by_size,
    read_json_landing,
    read_parquet_landing,
)
from siltline.tables.merging import precombine_changes
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table

# Daily landing folders are loaded in batches of this size to limit staged data and rework after a failure.
RUN_BYTES = 256 << 30


def bronze_spec(path: str, name: str | None = None, **settings) -> TableSpec:
    """Return a spec that keeps the latest version of each document per change date. `settings` override the defaults."""
    defaults = {
        "key": ("oid",),
        "order_by": ("ts", "seq"),
        "partition_by": ("ts_date",),
    }
    return TableSpec(path, name, **(defaults | settings))


def quarantine_path(table_path: str) -> str:
    """Return the default path for a table's rejected messages, a sibling of the table directory."""
    return f"{table_path.rstrip('/')}_quarantine"


def _unwrap_envelopes(envelopes: DataFrame) -> DataFrame:
    unwrapped = unwrap_documents(envelopes, before_on_delete=False)
    return unwrapped.withColumnRenamed("ts", "ts_ms").drop(
        "updateDescription", "source"
    )


def load_parquet_landing(
    spark: SparkSession,
    landing_folder: str,
    table_name: str,
    table_path: str,
    storage_settings: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> Table:
    """Upsert envelopes from a Parquet landing area, or one of its daily folders, into a registered table.

    Only the `after` image is read, and it is stored as the string-to-string map `values`. The raw images, update
    description and source metadata are dropped. Rows without an object id or timestamp are quarantined.
    If `schema` is omitted it is inferred from the files, so at least one file must exist.
    """
    apply_storage_settings(spark, storage_settings)
    spec = bronze_spec(table_path, table_name, order_by=("ts_ms", "seq"))
    loader = Loader(
        spark,
        LoadConfig(
            spec, quarantine_path(table_path), [_unwrap_envelopes], finish=values_as_map
        ),
    )
    for folders in group_folders_by_size(spark, landing_folder, RUN_BYTES):
        loader.write(read_parquet_landing(spark, folders, schema))
    return loader.table


def load_json_change_log(
    spark: SparkSession,
    landing_folder: str,
    envelope_schema: StructType,
    table_path: str,
    table_name: str | None = None,
) -> Table:
    """Load JSON Lines landing files into a change log, deduplicated by `seq` and partitioned by change date.

    Lines that do not match `envelope_schema` and changes that cannot be unwrapped are quarantined in full.
    """
    metadata_schema = StructType.fromDDL(
        "seq bigint, arrived_at timestamp, msg_key string"
    )

    def unwrap_lines(lines: DataFrame) -> DataFrame:
        marked_df = mark_rejected(
            lines, when(col(CORRUPT_RECORD_COLUMN).isNotNull(), "unreadable_line")
        )
        return unwrap_documents(marked_df).drop(CORRUPT_RECORD_COLUMN)

    log_spec = bronze_spec(table_path, table_name, key=("seq",), order_by=())
    lines = read_json_landing(
        spark, landing_folder, StructType([*metadata_schema, *envelope_schema])
    )
    return load_batch(
        lines,
        LoadConfig(
            log_spec,
            quarantine_path(table_path),
            [unwrap_lines],
            message_key=("seq", CORRUPT_RECORD_COLUMN),
        ),
    )


def backfill(
    table: Table,
    changes: DataFrame,
    first: date,
    last: date,
    quarantine: str | None = None,
) -> int:
    """Rebuild the partitions from `first` to `last` (inclusive) using only the given change envelopes.

    Existing rows in the range are overwritten, even if they are newer. Partitions left empty are dropped, and
    other partitions are neither read nor written. The date filter is pushed down to the scan of `changes`.
    Invalid changes in the range are written to `quarantine`, which defaults to the table's `quarantine_path`.
    """
    in_range = (col("ts_ms") >= midnight_ms(first)) & (
        col("ts_ms") < midnight_ms(last + timedelta(days=1))
    )
    table_schema = table.read().schema
    # A table with a `ts_ms` column was loaded from landing files, so rebuild it with the same transform.
    unwrap = _unwrap_envelopes if "ts_ms" in table_schema.names else unwrap_documents
    with table.staged(unwrap(changes.where(in_range))) as marked_df:
        quarantine_new_messages(
            Table(
                table.spark, TableSpec(quarantine or quarantine_path(table.spec.path))
            ),
            rejected(marked_df),
        )
        accepted_df = accepted(marked_df)
        if isinstance(table_schema["values"].dataType, MapType):
            accepted_df = values_as_map(precombine_changes(accepted_df, table.spec))
        return table.overwrite(
            accepted_df.select(
                *[name for name in accepted_df.columns if name in table_schema.names]
            ),
            partitions=lambda partition: partition[0] is not None
            and str(first) <= partition[0] <= str(last),
        )


def purge_deleted(table: Table, changes: DataFrame) -> int:
    """Remove documents whose latest change is a delete from all partitions.

    The object id comes from the message key, since many delete events have no document.
    """
    latest_df = get_latest_records(
        changes.select("msg_key", "ts_ms", "seq", "op"), ["msg_key"], ["ts_ms", "seq"]
    )
    keys = js.with_json_object(latest_df.where(is_delete()), "_id", "msg_key").select(
        js.string_at("_id", "$oid").alias("oid")
    )
    with persisted(keys.where(col("oid").isNotNull())) as deleted_keys:
        return table.delete_keys(deleted_keys)
