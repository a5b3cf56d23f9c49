"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, zeroifnull

from reelwise.scratch import materialize


def with_preceding_totals(
    df: DataFrame, group_col: str, order_by: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """For each `name: column` in `totals`, add the column's sum over the group's preceding rows.

    One window per group would put a large group in a single task. Instead the rows are range
    partitioned, and only the partition subtotals are accumulated per group. `group_col` must not
    contain nulls.
    """
    # Range boundaries come from a sample, so materialize the partitioning before using it twice.
    partitioned = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = _preceding_rows_frame(
        Window.partitionBy(group_col).orderBy("_range")
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(group_col, "_range").orderBy(*order_by)
    )
    offsets = partitioned.groupBy(group_col, "_range").agg(
        *(
            F.sum(F.sum(column)).over(preceding_ranges).alias(name)
            for name, column in totals.items()
        )
    )
    running_totals = {
        name: zeroifnull(name) + coalesce(F.sum(column).over(preceding_rows), lit(0))
        for name, column in totals.items()
    }
    return (
        partitioned.join(offsets, [group_col, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
