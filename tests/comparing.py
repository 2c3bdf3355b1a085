"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from siltline.frames import create_report_df

FEEDS = (
    "release_changes",
    "request_changes",
    "release_stored",
    "redeem_messages",
    "redeem_rows",
    "redeem_frames",
    "campaign_changes",
    "schema_versions",
    "campaign_frames",
    "envelope_schemas",
)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    return create_report_df(spark, list(rows), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(df: DataFrame, expected: Iterable[tuple], *columns: str) -> None:
    """Assert that the DataFrame, optionally projected to `columns`, contains exactly the expected rows."""
    actual_rows = Counter(collect_rows(df, *columns))
    expected_rows = Counter(map(_normalize_value, expected))
    missing = list((expected_rows - actual_rows).elements())
    extra = list((actual_rows - expected_rows).elements())
    assert not missing and not extra, (
        f"{len(missing)} rows are missing, like {missing[:3]!s:.1500}; "
        f"{len(extra)} are extra, like {extra[:3]!s:.1500}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's columns and rows match a DuckDB query over the feeds in `data_dir`."""
    with duckdb.connect() as conn:
        for feed in FEEDS:
            path = Path(data_dir, f"{feed}.parquet")
            conn.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())
