"""Temporary tables scoped to a single step of an operator."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siltline.frames import new_scratch_dir
from siltline.storage import Storage

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a new directory in shared scratch storage and reads it back.

    The stored data survives executor loss. The directory is deleted when the context exits, so any result needed
    afterwards must be written elsewhere, for example with `frames.materialize`.
    """
    parent_dir, _, dir_name = new_scratch_dir(spark, label).rpartition("/")
    storage = Storage(spark, parent_dir)
    table_ids = itertools.count()

    def materialize_table(df: DataFrame) -> DataFrame:
        path = storage.locate(f"{dir_name}/{next(table_ids)}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_table
    finally:
        storage.remove(dir_name)
