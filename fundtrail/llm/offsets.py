"""Prefix sums within groups of any size, for sort keys whose distribution is known without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value` within each group, ordered by `bucket` and then `order_by`.

    Each bucket is sorted independently, and only a group's bucket totals are shuffled to a single partition.
    The grouping columns must not be null, and `df` is read twice.
    """

    def sum_preceding(
        amount: Column, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucketed_df = df.withColumn("_lane", bucket)
    bucket_keys = [*group_by, "_lane"]
    bucket_offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *bucket_keys,
            sum_preceding(col("_total"), group_by, ["_lane"]).alias("_carried")
        )
    )
    return (
        bucketed_df.join(bucket_offsets_df, bucket_keys)
        .withColumn(
            output_column, col("_carried") + sum_preceding(value, bucket_keys, order_by)
        )
        .drop("_lane", "_carried")
    )


def bucket_by_hash(hash_column: Column | str, count: int) -> Column:
    """Split `count` 64-bit hashes into roughly sqrt(`count`) order-preserving buckets."""
    return shiftright(hash_column, 63 - count.bit_length() // 2)


def bucket_by_number(number_column: Column | str, count: int) -> Column:
    """Split the integers in [0, `count`) into roughly sqrt(`count`) order-preserving buckets."""
    return shiftright(number_column, count.bit_length() // 2)
