"""An isolated workspace for each plan run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltline.frames import new_scratch_dir, spread
from siltline.jobs.bronze import bronze_spec, quarantine_path
from siltline.jobs.loading import quarantine_new_messages
from siltline.operators.envelopes import unwrap_documents
from siltline.operators.rejects import REJECTED, accepted, rejected
from siltline.streaming.ingest import Ingest
from siltline.streaming.settings import build_ingest
from siltline.tables.catalog import create_database
from siltline.tables.spec import TableSpec
from siltline.tables.table import Table


class Workspace:
    """A new directory in the cluster's shared scratch space, with a catalog database named after it."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = new_scratch_dir(spark, label)
        self._database: str | None = None

    @property
    def database(self) -> str:
        """The database name. The database is created on first access."""
        if self._database is None:
            self._database = self.root.rpartition("/")[2].replace("-", "_")
            create_database(self.spark, self._database, self.path("warehouse"))
        return self._database

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.root}/{name}"

    def name(self, table: str) -> str:
        """Return the table name qualified with the workspace database."""
        return f"{self.database}.{table}"

    def table(self, name: str, **settings: Any) -> Table:
        """Return a path-based table that is not registered in the catalog."""
        return Table(self.spark, TableSpec(self.path(name), **settings))

    def common_settings(self) -> dict[str, str]:
        """Return the ingest settings that store tables, checkpoints and quarantined records in the workspace."""
        return {"base_path": self.root, "database": self.database}

    def ingest(self, table: str, **settings: Any) -> Ingest:
        """Build an `Ingest` that writes to the workspace."""
        return build_ingest(self.spark, table, **self.common_settings(), **settings)

    def bronze_from(
        self, stored_df: DataFrame, *, registered: bool = False, **settings: Any
    ) -> Table:
        """Create a bronze table seeded with a previous loader's output, which has one row per document and day.

        The seed rows have a null `seq`, so a change with the same timestamp replaces them.
        """
        spec = bronze_spec(
            self.path("release"),
            self.name("release") if registered else None,
            **settings,
        )
        table = Table(self.spark, spec)
        seed_df = stored_df.withColumn("seq", lit(None).cast("bigint"))
        if "ts_date" in spec.identity:
            table.append(seed_df)
        else:
            table.overwrite(seed_df)
        return table

    @contextmanager
    def bronze_rows(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Stage a document feed's changes, quarantine invalid rows, and yield valid ones for a `bronze_from` table."""
        unwrapped_df = unwrap_documents(spread(changes)).select(
            "oid", "ts_date", "ts", "op", "values", "seq", REJECTED
        )
        quarantine = self.table(quarantine_path("release"))
        with quarantine.staged(unwrapped_df) as staged_df:
            quarantine_new_messages(quarantine, rejected(staged_df))
            yield accepted(staged_df)
