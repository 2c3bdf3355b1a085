"""Plain Parquet tables partitioned by date, in the directory layouts that other loaders use."""

from __future__ import annotations

from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from siltline.frames import create_empty_df
from siltline.functions.types import plain
from siltline.storage import Storage


class FolderStyle(StrEnum):
    """Naming convention for date partition directories."""

    NAMED = "named"
    """`ts_date=2025-02-20`"""
    BARE = "bare"
    """`2025-02-20`"""


def write_day_folders(
    df: DataFrame, root: str, date_col: str, style: FolderStyle
) -> None:
    """Write `df` to a new directory partitioned by `date_col`, which is stored only in the directory names."""
    df.write.partitionBy(date_col).parquet(root)
    if style == FolderStyle.BARE:
        storage = Storage(df.sparkSession, root)
        for name in storage.matching(f"{date_col}=*"):
            storage.rename(name, name.removeprefix(f"{date_col}="))


def read_day_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    date_col: str,
    style: FolderStyle,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Read the partitions from `start_date` to `end_date` inclusive, without listing or opening any others.

    The schema's `date_col` is derived from the directory names. Missing partitions are skipped.
    """
    storage = Storage(spark, root)
    prefix = f"{date_col}=" if style == FolderStyle.NAMED else ""
    partition_names = (
        f"{prefix}{start_date + timedelta(offset)}"
        for offset in range((end_date - start_date).days + 1)
    )
    paths = [storage.locate(name) for name in partition_names if storage.exists(name)]
    if not paths:
        return create_empty_df(spark, plain(schema))
    if style == FolderStyle.NAMED:
        return (
            spark.read.schema(schema)
            .option("basePath", storage.root)
            .parquet(*paths)
            .select(*schema.names)
        )
    data_schema = StructType([f for f in schema if f.name != date_col])
    partition_value = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    df = spark.read.schema(data_schema).parquet(*paths)
    return df.withColumn(date_col, partition_value.cast("date")).select(*schema.names)
