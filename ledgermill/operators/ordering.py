"""Running totals and row numbers over a whole table, or over groups of any size.

A plain window sends all rows of a partition to one task. This module splits large partitions into
blocks by the high bits of an integer sort column, such as a posting id. Each block is aggregated
independently and then combined with the total of the preceding blocks. Block assignment depends
only on the values, so task retries are deterministic and no checkpoint is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgermill.operators.skew import hot_groups

# A block spans 2**16 integer values, and a second-level block spans 2**24 blocks. That leaves
# 24 of the 64 bits for the final window, however dense or sparse the values are.
BLOCK_BITS = (16, 24)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: a per-row value, an aggregate function, and a function to combine partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum with the same data type as ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> RunningAggregate:
    return running_sum(lit(1).cast("long"))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max_spec(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    group: Sequence[str] = (),
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of ``totals``, aggregated over the group up to and including the current row.

    The ``order`` columns must be non-null and uniquely identify a row within its group. The last integer
    column is split into blocks, so the columns before it should have low cardinality, like a date. Pass
    ``sizes_from`` if group sizes are cheaper to estimate from another DataFrame.
    """
    rows = rows.withColumns({name: total.value for name, total in totals.items()})
    if not group:
        return _running_totals_by_block(
            rows, [], order, totals, BLOCK_BITS, Window.currentRow
        )
    hot_keys = hot_groups(rows if sizes_from is None else sizes_from, group)
    if hot_keys is None:
        return _running_totals_by_window(rows, group, order, totals, Window.currentRow)
    is_hot = xxhash64(*group) == col("group_hash")
    normal_rows = rows.join(hot_keys, is_hot, "left_anti")
    hot_rows = rows.join(hot_keys, is_hot, "left_semi")
    hot_totals = _running_totals_by_block(
        hot_rows, group, order, totals, BLOCK_BITS, Window.currentRow
    )
    return _running_totals_by_window(
        normal_rows, group, order, totals, Window.currentRow
    ).unionByName(hot_totals)


def _running_totals_by_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    last_row: int,
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    return rows.withColumns(
        {
            name: total.aggregate(name).over(window).cast(rows.schema[name].dataType)
            for name, total in totals.items()
        }
    )


def _running_totals_by_block(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    block_bits: Sequence[int],
    last_row: int,
) -> DataFrame:
    if not block_bits:
        return _running_totals_by_window(rows, group, order, totals, last_row)
    types = {field.name: field.dataType for field in rows.schema}
    integer_indices = [
        index
        for index, name in enumerate(order)
        if isinstance(types[name], IntegralType)
    ]
    if not integer_indices:
        raise ValueError(
            f"the order {list(order)} has no integer column to cut into blocks"
        )
    split_column = order[integer_indices[-1]]
    block_column = f"_block{len(block_bits)}"
    block_order = [*order[: integer_indices[-1]], block_column]
    block_key = [*group, *block_order]

    with_block = rows.withColumn(
        block_column, shiftright(col(split_column).cast("long"), block_bits[0])
    )
    local_totals = _running_totals_by_window(
        with_block, block_key, order[integer_indices[-1] :], totals, last_row
    )
    block_totals = with_block.groupBy(*block_key).agg(
        *(
            total.aggregate(name).cast(types[name]).alias(name)
            for name, total in totals.items()
        )
    )
    offsets = _running_totals_by_block(
        block_totals, group, block_order, totals, block_bits[1:], last_row=-1
    )
    offsets = offsets.toDF(*(f"_before_{name}" for name in offsets.columns))

    same_block = [col(name).eqNullSafe(col(f"_before_{name}")) for name in group]
    same_block += [col(name) == col(f"_before_{name}") for name in block_order]
    combined = {
        name: total.combine(col(name), col(f"_before_{name}")).cast(types[name])
        for name, total in totals.items()
    }
    return (
        local_totals.join(offsets, same_block, "left")
        .withColumns(combined)
        .select(*rows.columns)
    )
