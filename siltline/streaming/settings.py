"""Build ingest definitions from a settings mapping, such as a parsed TOML file.

{"common": {"base_path": "s3a://lake/coupons", "key": ["oid"], ...},
 "tables": {"release": {"topic": "cdc.releases"}, "requested": {"topic": "cdc.requests"}}}
"""

from __future__ import annotations

import pkgutil
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import MapType, StructType

from siltline.jobs.flat import flat_spec
from siltline.jobs.loading import LoadConfig, Transform
from siltline.operators import envelopes
from siltline.operators.avro_frames import decode_frames
from siltline.operators.flatten import FlatLayout
from siltline.operators.rejects import mark_rejected
from siltline.sources.avro_schemas import parse_schema_file, read_schema_file
from siltline.sources.registry import registered_versions
from siltline.sources.topics import FileTopic, KafkaTopic, Topic
from siltline.streaming.ingest import FlatCopy, Ingest
from siltline.tables.spec import TableSpec

_TABLE_SETTINGS = {f.name for f in fields(TableSpec)} - {"path", "name"}


@dataclass(frozen=True)
class IngestSettings:
    """Per-table ingest settings, excluding those defined by `TableSpec`.

    Attributes:
        base_path: Root directory. The table is written to `base_path/database/table` unless `path` is set.
        checkpoint: Checkpoint name; defaults to the table name. A new name restarts the stream from scratch.
        topic: A Kafka topic on `kafka_servers`. Alternatively, set `files` to a Parquet directory or file.
        encoding: 'columns' if messages are already decoded; 'json' to parse `msg_value` with `source_schema`;
            'avro' to decode it with `subject` from the schema `registry` (a URL or a Parquet table). The registry
            is queried before each batch. The Avro reader schema is `source_schema` if set, otherwise the latest version.
        shape: 'document' or 'relational' for CDC envelopes, 'flat' for plain rows.
        lenient: For JSON document topics, accept wrapped envelopes, missing timestamps and plain string IDs.
        target_schema: A file with the schema that rows are cast to. Its type for `values` determines whether
            documents are stored as a map or as a JSON string.
        time_partition: The epoch-millisecond `column` that the partition columns are derived from, with an
            optional `pattern` and `zone`.
        transforms: Custom transforms, as callables or `module:function` names. They receive documents as JSON strings.
        required: Columns that must not be null or empty.
        audit_log: Whether to also write every accepted row to an audit log.
        flat_table: The name of a flattened, typed copy of the documents in the same database, refreshed
            after each batch.
        flat_layout: The flat table's `extracts` and the fields to `drop`; every other top-level field becomes a column.
    """

    base_path: str
    database: str = "default"
    path: str | None = None
    checkpoint: str | None = None
    topic: str | None = None
    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None
    files: str | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = 1 << 40
    encoding: str = "columns"
    source_schema: str | None = None
    registry: str | None = None
    subject: str | None = None
    shape: str = "flat"
    lenient: bool = False
    target_schema: str | None = None
    time_partition: Mapping[str, str] | None = None
    transforms: Sequence[Transform | str] = ()
    required: Sequence[str] = ()
    audit_log: bool = False
    flat_table: str | None = None
    flat_layout: Mapping[str, Any] = field(default_factory=dict)

    @property
    def arrives_as_rows(self) -> bool:
        """Whether messages need no decoding, unwrapping or derived partition columns."""
        return (self.encoding, self.shape, self.time_partition) == (
            "columns",
            "flat",
            None,
        )

    def need(self, name: str) -> Any:
        """Return a conditionally required setting, raising `ValueError` if it is not set."""
        if getattr(self, name) is None:
            raise ValueError(f"the setting {name!r} is missing")
        return getattr(self, name)


def ingests_from_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> list[Ingest]:
    """Build an ingest for each entry in `tables`. Per-table settings override the `common` ones."""
    common = settings.get("common", {})
    return [
        build_ingest(spark, table, **{**common, **overrides})
        for table, overrides in settings["tables"].items()
    ]


def build_ingest(spark: SparkSession, table: str, **settings: Any) -> Ingest:
    """Build the ingest for one table from `IngestSettings` and `TableSpec` fields."""
    if (
        unknown_keys := settings.keys()
        - _TABLE_SETTINGS
        - {f.name for f in fields(IngestSettings)}
    ):
        raise ValueError(f"unknown settings for {table}: {sorted(unknown_keys)}")
    config = IngestSettings(
        **{
            name: value
            for name, value in settings.items()
            if name not in _TABLE_SETTINGS
        }
    )
    database_dir = f"{config.base_path.rstrip('/')}/{config.database}"
    spec = TableSpec(
        config.path or f"{database_dir}/{table}",
        f"{config.database}.{table}",
        **{name: value for name, value in settings.items() if name in _TABLE_SETTINGS},
    )
    if not spec.key:
        raise ValueError(f"the setting 'key' is missing for {table}")
    schema = read_schema_file(config.target_schema) if config.target_schema else None
    stores_map = (
        bool(schema)
        and "values" in schema.names
        and isinstance(schema["values"].dataType, MapType)
    )
    builtin_transforms = (
        [] if config.arrives_as_rows else [_build_transform(spark, config, spec)]
    )
    custom_transforms = [
        pkgutil.resolve_name(step) if isinstance(step, str) else step
        for step in config.transforms
    ]
    load_config = LoadConfig(
        spec,
        quarantine=f"{database_dir}/_quarantine/{table}",
        transforms=[*builtin_transforms, *custom_transforms],
        target_schema=schema,
        required=config.required,
        audit_log=f"{database_dir}/_audit/{table}" if config.audit_log else None,
        finish=(
            envelopes.values_as_map
            if config.shape == "document" and stores_map
            else None
        ),
    )
    flat_copy = None
    if config.flat_table:
        flat_table_spec = flat_spec(
            f"{database_dir}/{config.flat_table}",
            f"{config.database}.{config.flat_table}",
        )
        flat_copy = FlatCopy(
            flat_table_spec, FlatLayout.from_settings(config.flat_layout)
        )
    return Ingest(
        table,
        _build_topic(config),
        load_config,
        f"{database_dir}/_checkpoints/{config.checkpoint or table}",
        flat_copy,
    )


def _build_topic(config: IngestSettings) -> Topic:
    if config.files:
        return FileTopic(
            config.files,
            "parquet",
            None,
            config.max_files_per_batch,
            config.max_bytes_per_batch,
        )
    servers = config.need("kafka_servers")
    topic_name = config.need("topic")
    return KafkaTopic(
        servers,
        topic_name,
        config.starting_offsets,
        config.max_messages_per_batch,
        config.kafka_options,
    )


def _build_transform(
    spark: SparkSession, config: IngestSettings, spec: TableSpec
) -> Transform:
    """Compose decoding, unwrapping and partitioning into one transform, so rejected messages keep their raw form."""
    if (config.encoding, config.shape) == ("json", "document"):
        schema = read_schema_file(config.need("source_schema"))
        steps = [
            partial(
                envelopes.unwrap_json_messages, schema=schema, lenient=config.lenient
            )
        ]
    else:
        steps = [_build_decoder(spark, config), _build_unwrapper(config, spec)]
    if config.time_partition:
        options = dict(config.time_partition)
        column = options.pop("column")
        steps.append(
            partial(
                envelopes.with_time_partition,
                epoch_ms=column,
                levels=spec.partition_by,
                **options,
            )
        )
    return lambda messages: reduce(lambda df, step: step(df), steps, messages)


def _build_decoder(spark: SparkSession, config: IngestSettings) -> Transform:
    match config.encoding:
        case "columns":
            return lambda messages: messages
        case "json":
            return partial(
                _decode_json, schema=read_schema_file(config.need("source_schema"))
            )
        case "avro":
            fetch_schema_versions = partial(
                registered_versions,
                spark,
                config.need("registry"),
                config.need("subject"),
            )
            reader_schema = (
                parse_schema_file(config.source_schema)
                if config.source_schema
                else None
            )
            return lambda messages: decode_frames(
                messages, fetch_schema_versions(), reader_schema
            )
    raise ValueError(
        f"unknown encoding {config.encoding!r}; choose 'columns', 'json' or 'avro'"
    )


def _decode_json(messages: DataFrame, schema: StructType) -> DataFrame:
    decoded_df = envelopes.decode_json(
        messages.where(col("msg_value").isNotNull()), schema
    )
    return mark_rejected(
        decoded_df, when(col("form") == "invalid", "bad_envelope"), messages.columns
    ).drop("form")


def _build_unwrapper(config: IngestSettings, spec: TableSpec) -> Transform:
    match config.shape:
        case "flat":
            return lambda df: df
        case "document":
            return envelopes.unwrap_documents
        case "relational":
            partition_source_cols = (
                [config.time_partition["column"]] if config.time_partition else []
            )
            return partial(
                envelopes.unwrap_rows, required=[*spec.key, *partition_source_cols]
            )
    raise ValueError(
        f"unknown shape {config.shape!r}; choose 'flat', 'document' or 'relational'"
    )
