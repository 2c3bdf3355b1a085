"""Skew-aware window aggregates over each key's ordered change history.

A window partitioned by key sorts a key's entire history in one task. To avoid this, hot keys are
range-partitioned into slices of roughly equal size. Windows run per slice and are combined with one
partial aggregate from each of the other relevant slices. Results match those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from siltline.frames import materialize
from siltline.operators.latest import position
from siltline.operators.skew import HOT_KEY_SAMPLES, sample_keys, skew_sample_size

_KEY = "_key"
_POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows that can be computed by merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the nearest non-null value. Wrap columns in a struct to get lag/lead behaviour."""
    return RunningAggregate(
        value, lambda v: last(v, ignorenulls=True), coalesce, depends_on_order=True
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null when there are no values."""
    return RunningAggregate(value, F.max, greatest)


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 when there are no values."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


@dataclass(frozen=True)
class Histories:
    """Rows partitioned by key and ordered within each key. Create instances with `Histories.of`."""

    sliced: DataFrame
    has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> Histories:
        """Order rows within each key, ascending with nulls first. Null keys are grouped together.

        The input is materialized because slicing and partial aggregation reread it, so pass only the
        required columns. The order of rows that tie on `order_by` is nondeterministic.
        """
        keyed_df = materialize(df, "histories").withColumns(
            {_KEY: position(key), _POSITION: position(order_by)}
        )
        sample_df = sample_keys(keyed_df, [_KEY, _POSITION])
        if sample_df is None:
            return cls(
                keyed_df.withColumn(_SLICE, lit(None).cast("int")), has_slices=False
            )
        split_points_df = (
            sample_df.groupBy(_KEY)
            .agg(array_sort(collect_list(_POSITION)).alias("_cuts"))
            .where(size("_cuts") >= HOT_KEY_SAMPLES)
        )
        # The slice index is the number of the key's split points at or before the row, found by binary search.
        # It is null for keys without split points. The total number of split points is at most the sample size.
        sliced_df = keyed_df.join(broadcast(split_points_df), _KEY, "left").withColumn(
            _SLICE, expr("if(isnull(_cuts), NULL, 0)")
        )
        for bit in reversed(range(skew_sample_size(df).bit_length())):
            split_reached = f"get(_cuts, {_SLICE} + {2**bit - 1}) <= {_POSITION}"
            sliced_df = sliced_df.withColumn(
                _SLICE, expr(f"{_SLICE} + if({split_reached}, {2**bit}, 0)")
            )
        return cls(sliced_df.drop("_cuts"), has_slices=True)

    def look_back(self, **aggregates: RunningAggregate) -> Histories:
        """Add aggregates over the key's preceding rows, excluding the current row."""
        return self._scan(aggregates, asc, max_by)

    def look_ahead(self, **aggregates: RunningAggregate) -> Histories:
        """Add aggregates over the key's following rows, excluding the current row."""
        return self._scan(aggregates, desc, min_by)

    def where(self, condition: Column) -> Histories:
        """Filter rows by `condition`. Subsequent aggregates use only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows with all added aggregates, dropping the internal columns."""
        return self.sliced.drop(_KEY, _POSITION, _SLICE)

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        sort_order: Callable,
        last_by: Callable,
    ) -> Histories:
        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.depends_on_order:
                return last_by(agg.value, when(agg.value.isNotNull(), col(_POSITION)))
            return agg.aggregate(agg.value)

        frame_bounds = (Window.unboundedPreceding, -1)
        slice_window = (
            Window.partitionBy(_KEY)
            .orderBy(sort_order(_SLICE))
            .rowsBetween(*frame_bounds)
        )
        row_window = (
            Window.partitionBy(_KEY, _SLICE)
            .orderBy(sort_order(_POSITION))
            .rowsBetween(*frame_bounds)
        )

        within_slice_df = self.sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(row_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.has_slices:
            final_cols = {
                name: agg.combine(col(name), lit(None))
                for name, agg in aggregates.items()
            }
            return replace(self, sliced=within_slice_df.withColumns(final_cols))

        # Safe to broadcast: there is one row per hot key slice, so at most twice the sample size.
        cross_slice_df = (
            self.sliced.where(col(_SLICE).isNotNull())
            .groupBy(_KEY, _SLICE)
            .agg(
                *[aggregate_slice(agg).alias(name) for name, agg in aggregates.items()]
            )
            .select(
                _KEY,
                _SLICE,
                *[
                    agg.aggregate(col(name)).over(slice_window).alias(f"_far_{name}")
                    for name, agg in aggregates.items()
                ],
            )
        )
        combined_df = within_slice_df.join(
            broadcast(cross_slice_df), [_KEY, _SLICE], "left"
        ).withColumns(
            {
                name: agg.combine(col(name), col(f"_far_{name}"))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self, sliced=combined_df.drop(*[f"_far_{name}" for name in aggregates])
        )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    time_col: str,
    tiebreaker_col: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, added as the `version` struct.

    Both inputs must have the three named columns. Among versions with the same time, the one with the highest
    `tiebreaker_col` is used. Null keys and times never match. The inputs are unioned and sorted, avoiding a range join.
    """
    common_cols = [key, time_col, tiebreaker_col]
    timeline_df = (
        versions_df.where(col(key).isNotNull() & col(time_col).isNotNull())
        .select(
            *common_cols, lit(False).alias("_is_event"), struct("*").alias("_version")
        )
        .unionByName(
            events_df.withColumn("_is_event", lit(True)), allowMissingColumns=True
        )
    )
    histories = Histories.of(
        timeline_df, [key], [time_col, "_is_event", tiebreaker_col]
    )
    matched_df = histories.look_back(version=nearest_non_null(col("_version"))).rows()
    return matched_df.where("_is_event").select(*events_df.columns, "version")


def versions_with_validity(
    changes_df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a key's `state_col` is unchanged.

    Expects at most one change per key and time; a null state represents a delete. Returns the key, the state,
    a 1-based `version_no`, `valid_from` and an exclusive `valid_to`, which is null for the current version.
    """
    has_state = col(state_col).isNotNull()
    state_changes = (
        Histories.of(changes_df.select(key, time_col, state_col), [key], [time_col])
        .look_back(previous=nearest_non_null(struct(state_col)))
        .where(~col(state_col).eqNullSafe(col("previous")[state_col]))
    )
    boundaries = Histories.of(state_changes.rows().drop("previous"), [key], [time_col])
    versions = boundaries.look_back(opened=total(has_state.cast("int"))).look_ahead(
        valid_to=nearest_non_null(col(time_col))
    )
    version_no = (col("opened") + 1).cast("int").alias("version_no")
    return (
        versions.rows()
        .where(has_state)
        .select(
            key, state_col, version_no, col(time_col).alias("valid_from"), "valid_to"
        )
    )
