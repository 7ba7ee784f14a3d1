"""Global row numbers and running aggregates that avoid moving all rows to a single partition.

The data is split into ordered partitions. Each partition is processed independently and then
adjusted by an aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.scratch import materialize


def _materialize_with_partition_id(df: DataFrame) -> DataFrame:
    """Add partition and row ids, then materialize because sampled range boundaries can differ between passes."""
    return materialize(
        df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _over_preceding_partitions(
    agg_func: Callable[[str], Column], column: str, group_cols: Sequence[str] = ()
) -> Column:
    """Aggregate over preceding partitions. Use on a per-partition summary, whose size scales with the partition count."""
    return agg_func(column).over(
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    df: DataFrame, output_col: str, restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in the current row order.

    ``restart_by`` must have low cardinality, and rows with equal values must be adjacent.
    """
    partitioned_df = _materialize_with_partition_id(df)
    preceding_count = F.coalesce(
        _over_preceding_partitions(F.sum, "_size", restart_by), F.lit(0)
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", *restart_by)
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
        .select(
            "_slice",
            *restart_by,
            (preceding_count - F.col("_first") + 1).alias("_shift"),
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), ["_slice", *restart_by]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def with_ordered_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    restart_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by ``order_by``, restarting for each non-null, low-cardinality ``restart_by`` key."""
    return with_row_number(df.orderBy(*restart_by, *order_by), output_col, restart_by)


def with_running_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running maximum of ``value_col``. Rows tied on ``order_by`` share a partition."""
    partitioned_df = _materialize_with_partition_id(df.repartitionByRange(*order_by))
    preceding_max_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.max(value_col).alias("_peak"))
        .select("_slice", _over_preceding_partitions(F.max, "_peak").alias("_carried"))
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hash partitioning would cause skew, giving some tasks several ranges and others none.
    repartitioned_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    )
    return repartitioned_df.join(F.broadcast(preceding_max_df), "_slice").select(
        *df.columns,
        F.greatest("_carried", F.max(value_col).over(running_window)).alias(output_col),
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with their rank. Only each partition's top rows are shuffled to a single task."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
