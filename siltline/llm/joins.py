"""Join against a numeric lookup table, choosing the join strategy by table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siltline.operators.skew import skew_aware_lookup

# A hash table of this many 64-bit numbers takes a few tens of megabytes.
MAX_BROADCAST_NUMBERS = 1 << 20


def sized_lookup(
    rows: DataFrame, table: DataFrame, key: str, *, numbers: int, row_id: Sequence[str]
) -> DataFrame:
    """Left-join `rows` to a lookup table with unique keys. `numbers` is the table's total count of numeric values.

    Small tables use a broadcast join. Larger ones use a shuffle join, salting the hot keys of `rows` by `row_id`.
    """
    if numbers <= MAX_BROADCAST_NUMBERS:
        return rows.join(broadcast(table), key, "left")
    return skew_aware_lookup(rows, table, key, row_id=row_id)
