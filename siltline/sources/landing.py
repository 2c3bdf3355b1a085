"""Landing zones: raw messages partitioned by arrival date, in directories such as `ts=2025-03-01`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from siltline.functions.times import timestamp_to_utc_date
from siltline.storage import Storage

DAY_FOLDER = "ts"
CORRUPT_RECORD_COLUMN = "unreadable_line"

_JSON_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


def write_to_landing(
    messages: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Append messages to the landing zone as Parquet or JSON Lines, partitioned by the UTC date of `arrived_at`."""
    dated_df = messages.withColumn(DAY_FOLDER, timestamp_to_utc_date("arrived_at"))
    options = _JSON_TIMESTAMPS if file_format == "json" else {}
    dated_df.write.mode("append").partitionBy(DAY_FOLDER).options(**options).format(
        file_format
    ).save(root)


def day_folder(root: str, day: date) -> str:
    """Return the partition path for a date."""
    return f"{root}/{DAY_FOLDER}={day}"


def list_landing_days(spark: SparkSession, root: str) -> list[date]:
    """List the landing zone's partition dates, oldest first."""
    return [
        date.fromisoformat(name.partition("=")[2])
        for name in Storage(spark, root).matching(f"{DAY_FOLDER}=*")
    ]


def group_folders_by_size(
    spark: SparkSession, path: str, max_bytes: int
) -> list[list[str]]:
    """Group landing partitions into batches of up to roughly `max_bytes`. Any other directory is a single batch."""
    storage = Storage(spark, path)
    partition_names = storage.matching(f"{DAY_FOLDER}=*")
    if not partition_names or partition_names != storage.matching("[!_.]*"):
        return [[path]]
    batches, remaining_bytes = [], 0
    for name in partition_names:
        if (size := storage.size(name)) > remaining_bytes or not batches:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(storage.locate(name))
        remaining_bytes -= size
    return batches


def read_parquet_landing(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet messages from one or more paths, either a whole landing zone or selected partitions."""
    return spark.read.load(path, "parquet", schema, recursiveFileLookup=True)


def read_json_landing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read messages like `read_parquet_landing`, but from JSON Lines with an explicit schema.

    Lines that are malformed or do not match the schema are preserved verbatim in the `unreadable_line` column.
    """
    return spark.read.json(
        path,
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        allowSingleQuotes=False,
        recursiveFileLookup=True,
    )
