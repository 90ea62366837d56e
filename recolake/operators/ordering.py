"""Row numbering, ranking and running sums that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from recolake.session import get_max_group_rows
from recolake.sources.scratch import stage


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition. The partition row counts then
    give the offsets that convert those numbers to a global sequence.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = np.zeros(stats[-1][0] + 1 if stats else 1, np.int64)
    for partition_id, min_serial, row_count in stats:
        offsets[partition_id] = start - min_serial
        start += row_count
    row_number = col("_serial") + lit(offsets)[col("_range")]
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
    start: int = 1,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from ``start``.

    Filtering on the unmodified row number lets Spark push the group limit below the shuffle, so
    each task shuffles at most ``limit`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
    return (
        top_df
        if start == 1
        else top_df.withColumn(rank_col, col(rank_col) + (start - 1))
    )


def has_skewed_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group exceeds the row limit for a single task."""
    counts = df.groupBy(*group_cols).count()
    return not counts.filter(
        col("count") > get_max_group_rows(df.sparkSession)
    ).isEmpty()


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    split: bool | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in ``values``.

    With ``split``, groups are range-partitioned and summed in parallel, and each partition is then
    offset by the totals of the preceding ones. By default, groups are split if any is skewed.
    Values must not be null, and ``order_by`` must have no ties.
    """
    if split is None:
        split = has_skewed_group(df, group_cols)

    def running_window(*partition_cols: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    if not split:
        return df.withColumns(
            {
                name: F.sum(value).over(running_window(*group_cols))
                for name, value in values.items()
            }
        )

    range_keys = [*group_cols, "_range"]
    partitioned_df = stage(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(preceding)).alias(name) for name in values)
    )
    sums = {
        name: col("_carried")[name] + F.sum(value).over(running_window(*range_keys))
        for name, value in values.items()
    }
    return (
        partitioned_df.join(
            totals.select(*range_keys, offsets.alias("_carried")), range_keys
        )
        .withColumns(sums)
        .select(*df.columns, *values)
    )
