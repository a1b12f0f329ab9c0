"""Skew-tolerant ranking, running aggregates and medians for groups of any size.

A regular window sorts an entire group in one task, so these functions check group sizes first. Groups larger
than `max_group_rows` are range-partitioned into slices. The window runs within each slice, and each slice's
partial aggregate is merged into the slices that follow it. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    when,
)

from fundtrail.functions.numbers import null_to_zero
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize, materialize_and_count
from fundtrail.session import max_group_rows, shuffle_partitions

Order = Sequence[Column | str]

_SLICES_PER_PARTITION = 4


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based row number in `place`."""
    spark = df.sparkSession
    in_top_n = col("place") <= n
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return number_rows(df, keys, order_by, "place").filter(in_top_n)

    def filter_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(in_top_n)

    # Up to that threshold, Spark limits each group to `n` rows per task before the shuffle. If there are so many
    # tasks that those rows would still overload the task handling a hot key, salt and reduce in two stages.
    num_partitions = shuffle_partitions(spark)
    if n * num_partitions > max_group_rows(spark):
        salted_df = df.withColumn(
            "_lane", spark_partition_id() % math.isqrt(num_partitions)
        )
        df = filter_top_n(salted_df, *keys, "_lane").drop("_lane")
    return filter_top_n(df, *keys)


def groups_fit_in_task(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group fits in a single task. Reads only the grouping columns."""
    return _find_oversized_groups(df, keys).isEmpty()


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    known_to_fit: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group. End `order_by` with a unique column so ties can be split across slices."""
    numbered_df = running_sum(df, keys, order_by, lit(1), output_col, known_to_fit)
    return numbered_df.withColumn(output_col, col(output_col).cast("int"))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    known_to_fit: bool = False,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row."""
    summed_df = _aggregate_preceding_rows(
        df,
        keys,
        order_by,
        value,
        output_col,
        F.sum,
        lambda acc, x: null_to_zero(acc) + null_to_zero(x),
        known_to_fit,
    )
    return summed_df.withColumn(output_col, null_to_zero(output_col) + value)


def last_value_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    known_to_fit: bool = False,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows in each group, excluding the current row."""

    def last_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True)

    return _aggregate_preceding_rows(
        df,
        keys,
        order_by,
        value,
        output_col,
        last_non_null,
        lambda acc, x: coalesce(x, acc),
        known_to_fit,
    )


def materialize_for_ordering(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a DataFrame that is expensive to recompute and return it with its `known_to_fit` flag."""
    materialized_df, row_count = materialize_and_count(df)
    return materialized_df, row_count <= max_group_rows(df.sparkSession)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact `median` of non-null values, averaging the middle two when `count` is even."""
    histogram, known_to_fit = materialize_for_ordering(
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = running_sum(
        histogram, keys, [value_col], col("_copies"), "_last_place", known_to_fit
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_copies").alias("count"))
    lower_median = F.min(when(2 * col("_last_place") >= col("count"), col(value_col)))
    upper_median = F.min(when(2 * col("_last_place") > col("count"), col(value_col)))
    return (
        join_null_safe(cumulative_counts, group_sizes, keys)
        .groupBy(*keys, "count")
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return group_sizes.filter(col("_rows") > max_group_rows(df.sparkSession)).select(
        *keys
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
    known_to_fit: bool,
) -> DataFrame:
    """Apply `agg_fn` over each row's preceding rows. `merge_fn` combines adjacent partial aggregates, earlier first."""

    def preceding_window(partition_cols: Sequence[str], sort_cols: Order) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if known_to_fit or groups_fit_in_task(df, keys):
        return df.withColumn(
            output_col, agg_fn(value).over(preceding_window(keys, order_by))
        )

    skewed_keys = materialize(_find_oversized_groups(df, keys))
    non_skewed_df = join_null_safe(df, skewed_keys, keys, "left_anti")
    skewed_df = join_null_safe(df, skewed_keys, keys, "left_semi")

    # Range boundaries are sampled, so materialize the slices to ensure both downstream reads see the same ones.
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    sliced_df = materialize(
        skewed_df.repartitionByRange(num_slices, *keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {
                output_col: agg_fn(value).over(preceding_window(slice_keys, order_by)),
                "_through": agg_fn(value).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_step": F.row_number().over(slice_window),
            }
        ),
        bulk=True,
    )
    prefix_aggregates = (
        sliced_df.groupBy(*slice_keys)
        .agg(max_by("_through", "_step").alias("_whole"))
        .select(
            *slice_keys,
            agg_fn(col("_whole"))
            .over(preceding_window(keys, ["_slice"]))
            .alias("_carried")
        )
    )
    return (
        join_null_safe(sliced_df, prefix_aggregates, slice_keys)
        .select(
            *df.columns, merge_fn(col("_carried"), col(output_col)).alias(output_col)
        )
        .unionByName(
            non_skewed_df.withColumn(
                output_col, agg_fn(value).over(preceding_window(keys, order_by))
            )
        )
    )
