"""The message loading pipeline shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from siltline.frames import create_empty_df, spread, union_all
from siltline.functions.types import conform_to_schema
from siltline.operators.rejects import REJECTED, accepted, reject_missing_keys, rejected
from siltline.tables.manifest import BatchId, Partition
from siltline.tables.merging import precombine_changes, match_keys
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for loading messages into a table.

    Attributes:
        quarantine: Path of the log that stores rejected messages with their rejection reasons.
        transforms: Applied in order to each batch. Each may reject rows with `rejects.mark_rejected`.
        target_schema: If set, rows are conformed to it: missing columns are added and extra ones dropped.
        required: Columns that must not be null or empty. Partition columns are always required.
        audit_log: Path of a log that stores every accepted row, not only the latest version.
        finish: An expensive final transform, such as document parsing. It must preserve every row and its key,
            partition and ordering values. The upsert skips it for versions superseded within the same batch.
        message_key: Columns that batch jobs use to deduplicate against already quarantined messages.
    """

    table: TableSpec
    quarantine: str
    transforms: Sequence[Transform] = ()
    target_schema: StructType | None = None
    required: Sequence[str] = ()
    audit_log: str | None = None
    finish: Transform | None = None
    message_key: Sequence[str] = ("seq",)

    @property
    def paths(self) -> list[str]:
        """The output paths of this load."""
        return [
            path for path in (self.table.path, self.quarantine, self.audit_log) if path
        ]


class Counts(NamedTuple):
    """Counts of read and rejected messages, including duplicates."""

    read: int = 0
    rejected: int = 0

    def since(self, previous: Counts) -> Counts:
        """Return the increase in counts since `previous`."""
        return Counts(self.read - previous.read, self.rejected - previous.rejected)


class Loader:
    """Loads messages one batch at a time according to a `LoadConfig`."""

    def __init__(self, spark: SparkSession, load: LoadConfig) -> None:
        self.spark = spark
        self.load = load
        self.table = Table(spark, load.table)
        self.quarantine = Table(spark, TableSpec(load.quarantine))
        self.audit_log = (
            Table(spark, TableSpec(load.audit_log)) if load.audit_log else None
        )

    @property
    def totals(self) -> Counts:
        """Cumulative message counts across all batches committed to the table."""
        return Counts(*self.table.properties.get("messages", ()))

    def rehearse(self, message_schema: StructType) -> tuple[DataFrame, DataFrame]:
        """Dry-run `split` on empty input to check that the transforms output the table's columns before reading data."""
        return self.split(create_empty_df(self.spark, message_schema), lambda df: df)

    def create(self, message_schema: StructType) -> None:
        """Create an empty table and quarantine if the table does not exist yet."""
        if not self.table.version:
            accepted_df, rejected_df = self.rehearse(message_schema)
            self.quarantine.create(rejected_df)
            self.table.create(self.as_stored(accepted_df))

    def write(self, messages: DataFrame, batch: BatchId | None = None) -> Counts:
        """Transform messages, quarantine the rejected ones and upsert the rest.

        The table is written last, and each output skips a `batch` it has already committed, so the
        batch can be retried after a crash at any point without losing or duplicating rows.
        """
        with ExitStack() as stack:
            input_df = spread(messages) if self.load.transforms else messages
            marked_dfs = self._mark(
                input_df, lambda df: stack.enter_context(self.table.staged(df))
            )
            counts, partition_counts = self._tally(messages, marked_dfs)
            accepted_df = accepted(marked_dfs[-1])
            rejected_df = _rejected_messages(marked_dfs, messages.schema)
            if not counts.rejected:
                self.quarantine.create(rejected_df)
            elif batch:
                self.quarantine.append(rejected_df.hint("rebalance"), batch=batch)
            else:
                quarantine_new_messages(
                    self.quarantine, rejected_df, self.load.message_key
                )
            if self.audit_log:
                self.audit_log.append(self.as_stored(accepted_df), batch=batch)
            changes = self.as_stored(
                precombine_changes(accepted_df, self.load.table)
                if self.load.finish
                else accepted_df
            )
            totals = [previous + added for previous, added in zip(self.totals, counts)]
            self.table.upsert(
                changes,
                batch=batch,
                properties={"messages": totals},
                counts=partition_counts,
            )
        return counts

    def split(
        self, messages: DataFrame, persist: Transform
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the transforms and return the accepted rows and the rejected messages.

        Wherever the plan branches into accepted and rejected rows, `persist` is called to cache or
        stage the DataFrame so that each transform runs only once.
        """
        marked_dfs = self._mark(messages, persist)
        return accepted(marked_dfs[-1]), _rejected_messages(marked_dfs, messages.schema)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Apply the `finish` transform and the target schema, if configured, to accepted rows."""
        final_df = df.transform(self.load.finish) if self.load.finish else df
        return (
            conform_to_schema(final_df, self.load.target_schema)
            if self.load.target_schema
            else final_df
        )

    def _mark(self, messages: DataFrame, persist: Transform) -> list[DataFrame]:
        """Return the output of each step that can reject rows. Only accepted rows are passed to the next step."""
        spec = self.load.table
        df = messages
        marked_dfs = []
        for transform in self.load.transforms:
            if REJECTED in df.columns:
                marked_dfs.append(persist(df))
                df = accepted(marked_dfs[-1])
            df = df.transform(transform)
        self.table.check(df)
        validated_df = reject_missing_keys(
            df, spec.key, spec.partition_by, self.load.required
        )
        return [*marked_dfs, persist(validated_df.drop("msg_value"))]

    def _tally(
        self, messages: DataFrame, marked_dfs: list[DataFrame]
    ) -> tuple[Counts, dict[Partition, int]]:
        """Count read messages, rejected messages and accepted rows per partition in a single aggregation."""
        *intermediate_dfs, final_df = marked_dfs
        if self.load.target_schema:
            addressing_fields = [
                f
                for f in self.load.target_schema
                if f.name in self.load.table.addressing_columns
            ]
            final_df = conform_to_schema(
                final_df, StructType([*addressing_fields, final_df.schema[REJECTED]])
            )
        is_accepted = col(REJECTED).isNull()

        def tag_outcome(
            df: DataFrame, outcome: Column, partition: Column = lit(None)
        ) -> DataFrame:
            return df.select(
                outcome.alias("outcome"),
                partition.cast("array<string>").alias("partition"),
            )

        outcome = when(is_accepted, "accepted").otherwise("rejected")
        tagged_dfs = [
            tag_outcome(messages, lit("read")),
            *(tag_outcome(df.where(~is_accepted), outcome) for df in intermediate_dfs),
            tag_outcome(
                final_df,
                outcome,
                when(is_accepted, self.table.snapshot().partition_for(final_df)),
            ),
        ]
        counts = union_all(tagged_dfs).groupBy("outcome", "partition").count().collect()
        totals = {
            outcome: count for outcome, partition, count in counts if partition is None
        }
        return Counts(**totals), {
            tuple(partition): count
            for _, partition, count in counts
            if partition is not None
        }


def _rejected_messages(
    marked_dfs: list[DataFrame], message_schema: StructType
) -> DataFrame:
    quarantine_schema = StructType(
        [*message_schema, StructField("rejected_for", StringType())]
    )
    return union_all(
        conform_to_schema(rejected(df), quarantine_schema) for df in marked_dfs
    )


def quarantine_new_messages(
    quarantine: Table, messages: DataFrame, message_key: Sequence[str] = ("seq",)
) -> None:
    """Append the rejected messages whose `message_key` is not already in the quarantine table."""
    snapshot = quarantine.snapshot()
    new_messages = (
        match_keys(messages, snapshot.read(), message_key, "left_anti")
        if snapshot.manifest.folders
        else messages
    )
    quarantine.append(new_messages.hint("rebalance"))


def load_batch(messages: DataFrame, load: LoadConfig) -> Table:
    """Load a batch DataFrame of messages. Writes to the table and the quarantine are idempotent."""
    loader = Loader(messages.sparkSession, load)
    loader.write(messages)
    return loader.table
