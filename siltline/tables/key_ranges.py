"""Key-range partitioning for keyed tables without partition columns.

IDs tend to increase over time and most changes affect recent records, so a batch touches only a few ranges,
whereas it would touch every hash bucket. Each range's folder is named after its lower bound. Ranges are hidden
from readers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    get,
    lit,
    lpad,
    split,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_LOWEST_BOUND = "0"
_BOUND_BYTES = 64
_SAMPLES_PER_RANGE = 32


def assign_key_range(
    df: DataFrame, key: Sequence[str], bounds: Iterable[str]
) -> Column:
    """Return the greatest bound less than or equal to each row's encoded key, using binary search."""
    sorted_bounds = sorted({_LOWEST_BOUND, *bounds})
    if len(sorted_bounds) == 1:
        return lit(_LOWEST_BOUND)
    bounds_array = split(lit(",".join(sorted_bounds)), ",")
    encoded_key = _encode_key_prefix(df, key)
    steps = lit(
        [1 << power for power in reversed(range(len(sorted_bounds).bit_length()))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step) <= encoded_key, index + step
        ).otherwise(index)

    return get(bounds_array, aggregate(steps, lit(0), advance_index))


def sample_range_bounds(
    df: DataFrame, key: Sequence[str], num_ranges: int
) -> list[str]:
    """Sample keys to compute bounds that split the rows into ranges of roughly equal size."""
    sample_df = df.select(_encode_key_prefix(df, key).alias("bound")).orderBy(
        xxhash64("bound")
    )
    bounds = sorted(
        row["bound"]
        for row in sample_df.limit(num_ranges * _SAMPLES_PER_RANGE).collect()
        if row["bound"]
    )
    return (
        [bounds[len(bounds) * i // num_ranges] for i in range(1, num_ranges)]
        if bounds
        else []
    )


def _encode_key_prefix(df: DataFrame, key: Sequence[str]) -> Column:
    """Encode the key prefix as hex, which preserves sort order and is safe in folder names."""

    def to_sortable_string(name: str) -> Column:
        text = col(name).cast("string")
        return (
            lpad(text, 20, "0")
            if isinstance(df.schema[name].dataType, IntegralType)
            else text
        )

    # Exclude timestamps because their string representation depends on the session time zone.
    key_parts = [
        to_sortable_string(name)
        for name in key
        if "timestamp" not in df.schema[name].dataType.simpleString()
    ]
    return F.hex(substring(concat_ws("\0", *key_parts).cast("binary"), 1, _BOUND_BYTES))
