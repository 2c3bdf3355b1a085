"""DataFrame utilities, including caching and materialization that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltline.functions.types import conform_to_schema, widen

MAX_TASKS_PER_SPLIT = 4


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Name a new folder under the shared folder that the cluster sets in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="siltline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, *, read_by: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back with `read_by` (default: its own session).

    This truncates the lineage, so downstream steps can reuse the data, prune columns and get row counts
    from Parquet footers without recomputation.
    """
    spark = read_by or rows.sparkSession
    path = new_scratch_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan to increase parallelism if at least half the cores would be idle during parsing.

    This applies to small files and topics with few partitions. Larger inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    return (
        rows.repartition(min(num_cores, num_partitions * MAX_TASKS_PER_SPLIT))
        if 0 < 2 * num_partitions <= num_cores
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, widening types. Column names are case-insensitive, as in SQL."""
    canonical_names = {
        name.lower(): name for df in reversed(dfs) for name in df.columns
    }
    aligned_dfs = [
        df.toDF(*[canonical_names[name.lower()] for name in df.columns]) for df in dfs
    ]
    schema = reduce(widen, [df.schema for df in aligned_dfs])
    return union_all(conform_to_schema(df, schema) for df in aligned_dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small job report without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
