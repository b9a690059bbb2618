"""Distributed prefix sums in any sort order, over a whole table or over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ledgermill.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the group's preceding rows. Group columns must not be null.

    Rows are range-partitioned about evenly, so a large group spans many tasks. The cross-partition window
    only sees one total per partition and group. The partitions are materialized to keep them stable on retry.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        name,
    )

    def sum_preceding(
        summand: Column, keys: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(summand).over(window) - summand

    totals = partitioned.groupBy("_range", *group_by).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range",
        *group_by,
        sum_preceding(col("_total"), group_by, ["_range"]).alias("_earlier"),
    )
    local_sums = partitioned.withColumn(
        name, sum_preceding(value, ["_range", *group_by], order_by)
    )
    return local_sums.join(offsets, ["_range", *group_by]).select(
        *df.columns, (col(name) + col("_earlier")).alias(name)
    )
