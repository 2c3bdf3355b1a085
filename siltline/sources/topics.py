"""Streaming sources for CDC topics. Every topic yields `seq`, `arrived_at` and the message columns."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, size, when
from pyspark.sql.streaming.listener import SourceProgress
from pyspark.sql.types import StructType

from siltline.storage import Storage

MAX_KAFKA_PARTITIONS = 1 << 14


class Topic(Protocol):
    """A streaming source that can be read from its earliest message or resumed from a checkpoint."""

    is_remote: ClassVar[bool]
    """Whether every pass over a batch, even a count, would fetch all its messages again."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        """Return the number of unread messages, given a batch's progress and the total consumed so far."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet or JSON Lines files. Files added later are read as new messages.

    A micro-batch reads all new files unless limited by `max_files_per_batch` (which takes precedence) or
    `max_bytes_per_batch`. Remaining files go to later batches, oldest first. `schema` is optional for Parquet.
    """

    is_remote: ClassVar[bool] = False

    path: str
    format: str = "parquet"
    schema: StructType | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    _counted: dict[frozenset[str], int] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Return the topic's current messages as a batch DataFrame."""
        if self.schema is None and self.format != "parquet":
            raise ValueError(f"a {self.format} topic needs a declared schema")
        return spark.read.load(
            self.path, self.format, self.schema, recursiveFileLookup=True
        )

    def file_count(self, spark: SparkSession) -> int:
        """Return the current number of files in the topic."""
        return len(self.snapshot(spark).inputFiles())

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = {}
        if self.max_files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.max_files_per_batch}
        elif self.max_bytes_per_batch:
            rate_limit = {"maxBytesPerTrigger": self.max_bytes_per_batch}
        schema = self.schema or self.snapshot(spark).schema
        return spark.readStream.load(
            self.path, self.format, schema, recursiveFileLookup=True, **rate_limit
        )

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        """Return the number of unread messages. Row counts are cached, so each file is counted only once."""
        messages = self.snapshot(spark)
        if new_files := frozenset(messages.inputFiles()).difference(*self._counted):
            self._counted[new_files] = spark.read.load(
                list(map(unquote, new_files)), self.format, messages.schema
            ).count()
        return sum(self._counted.values()) - consumed


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read as `seq`, `arrived_at`, `topic_partition`, `msg_key` (string) and `msg_value` (binary).

    Requires the `spark-sql-kafka` package on the classpath. `options` are passed through to the connector.
    """

    is_remote: ClassVar[bool] = True

    servers: str
    name: str
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka connector options. Starting offsets apply only when there is no checkpoint."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        options["startingOffsets"] = self.starting_offsets
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options | dict(self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        end_offsets, latest_offsets = (
            json.loads(offsets)[self.name]
            for offsets in (progress.endOffset, progress.latestOffset)
        )
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the topic schema.

    `seq` is unique across the topic and increases within a partition, so it orders the messages of each key.
    The query fails if the topic has more than `MAX_KAFKA_PARTITIONS` partitions, as `seq` could then collide.
    """
    limit_error = raise_error(
        lit(f"a topic may have at most {MAX_KAFKA_PARTITIONS} partitions")
    )
    partition = when(
        col("partition") < MAX_KAFKA_PARTITIONS, col("partition")
    ).otherwise(limit_error)
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + partition).alias("seq"),
        col("timestamp").alias("arrived_at"),
        col("partition").alias("topic_partition"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def append_to_topic(messages: DataFrame, path: str) -> None:
    """Append messages to the Parquet topic at `path`. Used to replay a captured feed incrementally."""
    messages.write.mode("append").parquet(path)


def replay_in_order(
    messages: DataFrame, path: str, *, parts: int = 3, max_messages: int = 10**9
) -> Iterator[None]:
    """Replay a captured feed into a Parquet topic in ascending `seq` ranges, yielding after each so it can be read.

    The feed is split into `parts` ranges, or more if needed to limit each to roughly `max_messages`. It is
    written once to a staging directory next to the topic, and the ranges are then moved in one at a time.
    """
    parent, _, topic = path.rstrip("/").rpartition("/")
    storage = Storage(messages.sparkSession, parent)
    staging_dir = f"staged-{uuid.uuid4().hex[:12]}"
    append_to_topic(messages.limit(0), path)
    parts = max(parts, math.ceil(messages.count() / max_messages))
    bounds = messages.approxQuantile(
        "seq", [i / parts for i in range(1, parts)], 0.1 / parts
    )
    part_col = size(
        F.filter(
            lit([int(bound) for bound in bounds]).cast("array<bigint>"),
            lambda x: x < col("seq"),
        )
    )
    messages.withColumn("part", part_col).write.partitionBy("part").parquet(
        storage.locate(staging_dir)
    )
    for part_id in range(len(bounds) + 1):
        if storage.exists(f"{staging_dir}/part={part_id}"):
            storage.rename(
                f"{staging_dir}/part={part_id}", f"{topic}/{staging_dir}-{part_id}"
            )
        yield
    storage.remove(staging_dir)
