"""Tests for reading ranges of daily partitions and reconciling reads, using synthetic rows."""

from datetime import date

import pytest

from siltline.jobs.inspection import VerificationError, verify_reads
from siltline.sources.day_folders import (
    FolderStyle,
    read_day_folders,
    write_day_folders,
)
from tests.comparing import assert_rows, create_df

COLUMNS = "oid string, ts_date date, ts bigint, values string"
ROWS = [("a", date(2025, 3, day), day, "{}") for day in (1, 2, 4, 5)]


@pytest.mark.parametrize("style", FolderStyle)
def test_date_range_read_prunes_partitions(spark, tmp_path, style):
    df = create_df(spark, COLUMNS, ROWS)
    root = str(tmp_path / "days")
    write_day_folders(df, root, "ts_date", style)

    result_df = read_day_folders(
        spark, root, df.schema, "ts_date", style, date(2025, 3, 2), date(2025, 3, 4)
    )
    assert_rows(result_df, ROWS[1:3])
    assert len(result_df.inputFiles()) == 2
    assert read_day_folders(
        spark, root, df.schema, "ts_date", style, date(2025, 3, 3), date(2025, 3, 3)
    ).isEmpty()


@pytest.mark.parametrize(
    "last_day", [[], [("a", date(2025, 3, 5), 5, "[]")], ROWS[-1:] * 2]
)
def test_verification_fails_on_missing_modified_or_duplicate_row(spark, last_day):
    reads = {
        "input": create_df(spark, COLUMNS, ROWS),
        "path": create_df(spark, COLUMNS, ROWS[:-1] + last_day),
    }
    with pytest.raises(VerificationError, match=r"\['2025-03-05'\]"):
        verify_reads(reads)
