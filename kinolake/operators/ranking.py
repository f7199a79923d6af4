"""Exact ranking operators that avoid processing an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinolake.operators.joins import skew_join
from kinolake.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1)
    # Within a single partition these ids are consecutive, starting at 0 in row order.
    return top_df.withColumn("place", (F.monotonically_increasing_id() + 1).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    *,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark applies the limit in each task before the shuffle (``WindowGroupLimit``), so large
    groups do not cause skew. With ``with_ties``, tied rows share a rank.
    """
    rank_expr = F.rank() if with_ties else F.row_number()
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("place", rank_expr.over(window)).where(F.col("place") <= k)


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based row number, ``place``, in one shuffle. ``order_by`` must have no ties.

    Rows are numbered within each range partition, then offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the sorted data is materialized to give both
    steps the same partitioning.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")
    # Safe to collect: one row per shuffle partition, regardless of input size.
    stats = (
        sorted_df.groupBy("_range")
        .agg(F.count("*"), F.min("_serial"))
        .toArrow()
        .sort_by("_range")
    )
    partition_ids, row_counts, min_row_ids = (
        column.to_numpy() for column in stats.columns
    )
    first_row_numbers = row_counts.cumsum() - row_counts + 1
    offsets = pa.table(
        {"_range": partition_ids, "_shift": first_row_numbers - min_row_ids}
    )
    return sorted_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    ).select((F.col("_serial") + F.col("_shift")).alias("place"), *df.columns)


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency (``tied``), cumulative
    count (``at_most``) and group size (``total``).

    Duplicate values are aggregated before the shuffle. The counts are then range-partitioned
    evenly, spreading a large group across many partitions. Running sums are computed within each
    partition, and only the partition totals are accumulated across the group.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("tied"))
    partition_key = F.struct(*group_cols, F.spark_partition_id().alias("range_no"))
    partitioned_counts = materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_piece", partition_key
        ),
        "pieces",
    )

    group_window = Window.partitionBy(*[f"_piece.{name}" for name in group_cols])
    preceding_window = group_window.orderBy("_piece.range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_counts.groupBy("_piece")
        .agg(F.sum("tied").alias("size"))
        .select(
            "_piece",
            F.zeroifnull(F.sum("size").over(preceding_window)).alias("_offset"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("tied").over(Window.partitionBy("_piece").orderBy(value_col))
    cumulative_count = (F.col("_offset") + F.col("_within")).alias("at_most")
    return (
        partitioned_counts.withColumn("_within", running_count)
        .join(offsets, "_piece")
        .select(*group_cols, value_col, "tied", cumulative_count, "total")
    )


def with_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ``at_most`` and ``total`` columns from :func:`value_distribution` to every row.

    Ranks and percentiles can be derived from them. Null keys form their own group.
    """
    df = materialize(df, "ranked")
    join_key = F.struct(*group_cols, value_col).alias("_cell")
    distribution = value_distribution(df, group_cols, value_col).select(
        join_key, "at_most", "total"
    )
    return skew_join(df.select("*", join_key), distribution, "_cell").drop("_cell")


def median_of_distribution(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of a :func:`value_distribution`."""
    midpoint = F.col("total") / 2
    cumulative_count = F.col("at_most")
    spans_midpoint = (cumulative_count >= midpoint) & (
        cumulative_count - F.col("tied") <= midpoint
    )
    return F.avg(F.when(spans_midpoint, F.col(value_col)))
