"""Null-safe joins, joins that reuse a shuffle, and skewed many-to-many joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fundtrail.session import max_tile_side

TILE_KEY = ["_left_stripe", "_right_stripe"]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def join_in_shuffle(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    shuffle_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner-join `lookup_df`, which has at most one row per key, reusing a shuffle that the next step needs anyway.

    A regular join of large tables would first hash-partition by all of `keys`. `shuffle_fn` may repartition by a
    subset of them, or by range. All rows for a key must fit in one task.
    """
    lookup_struct = struct(
        *(column for column in lookup_df.columns if column not in keys)
    ).alias("_facts")
    union_df = df.unionByName(
        lookup_df.select(*keys, lookup_struct), allowMissingColumns=True
    ).dropna(subset=list(keys))
    return (
        shuffle_fn(union_df)
        .withColumn(
            "_found", first("_facts", ignorenulls=True).over(Window.partitionBy(*keys))
        )
        .filter(col("_facts").isNull() & col("_found").isNotNull())
        .select(*df.columns, "_found.*")
    )


def tile(
    df: DataFrame,
    side: str,
    salt_source: Column,
    row_count: Column,
    other_row_count: Column,
) -> DataFrame:
    """Salt the `"left"` or `"right"` side of a many-to-many join. The join keys must then include `TILE_KEY`.

    `row_count` and `other_row_count` are the per-key row counts on this side and the other side.
    Each row is assigned to a salt bucket by the hash of `salt_source` and replicated once per bucket of the
    other side. This splits a key's m x n pairs into tiles of bounded size, with each pair in exactly one tile.
    Keys that fit in a single tile are not replicated.
    """
    salt_col, other_salt_col = {"left": TILE_KEY, "right": TILE_KEY[::-1]}[side]
    bucket_size = max_tile_side(df.sparkSession)

    def count_buckets(num_rows: Column) -> Column:
        return greatest(ceil(num_rows / bucket_size), lit(1))

    return df.select(
        "*",
        pmod(xxhash64(salt_source), count_buckets(row_count)).alias(salt_col),
        explode(sequence(lit(0), count_buckets(other_row_count) - 1)).alias(
            other_salt_col
        ),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_source: str,
    right_salt_source: str,
) -> DataFrame:
    """Inner-join on non-null keys, salting both sides so that no task produces more than one tile per key.

    Both inputs are read twice, so they should be materialized or cheap to compute.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = (
        tagged_keys.groupBy(*keys)
        .agg(
            count_if("_left").alias("_left_rows"),
            count_if(~col("_left")).alias("_right_rows"),
        )
        .filter(least("_left_rows", "_right_rows") > 0)
    )
    left_count = col("_left_rows")
    right_count = col("_right_rows")
    left = tile(
        left.join(key_counts, keys),
        "left",
        col(left_salt_source),
        left_count,
        right_count,
    )
    right = tile(
        right.join(key_counts, keys),
        "right",
        col(right_salt_source),
        right_count,
        left_count,
    )
    # The output is far larger than the input, so shuffle even small inputs to spread the join across tasks.
    return left.join(right.hint("merge"), keys + TILE_KEY).drop(
        "_left_rows", "_right_rows", *TILE_KEY
    )


def with_suffix(df: DataFrame, suffix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Rename every column not in `exclude` to `<name>_<suffix>` to disambiguate one side of a join."""
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in df.columns if c not in exclude}
    )


def pair_members(df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Self-join on `keys` to pair distinct members, lower value first. Non-key columns are suffixed `_a` and `_b`."""
    col_a = f"{member_col}_a"
    col_b = f"{member_col}_b"
    pairs = tiled_join(
        with_suffix(df, "a", keys), with_suffix(df, "b", keys), keys, col_a, col_b
    )
    return pairs.filter(col(col_a) < col(col_b))


def find_shared_items(
    pairs: DataFrame, items: DataFrame, member_col: str, item_keys: Sequence[str]
) -> DataFrame:
    """Return one row per (`<member_col>_a`, `<member_col>_b`) pair and item that both members share.

    The smaller member's items are looked up in the larger member's, so a very large member does not increase the
    cost of its pairs. The item count, `size`, and the non-key item columns are suffixed `_small` and `_large`.
    """
    item_counts = items.groupBy(member_col).agg(
        struct(count("*").alias("size"), member_col).alias("sized")
    )
    smaller_member = least("sized_a", "sized_b")
    larger_member = greatest("sized_a", "sized_b")
    return (
        pairs.join(with_suffix(item_counts, "a"), f"{member_col}_a")
        .join(with_suffix(item_counts, "b"), f"{member_col}_b")
        .withColumns(
            {
                f"{column}_small": smaller_member[column]
                for column in ("size", member_col)
            }
        )
        .withColumns(
            {
                f"{column}_large": larger_member[column]
                for column in ("size", member_col)
            }
        )
        .drop("sized_a", "sized_b")
        .join(with_suffix(items, "small", item_keys), f"{member_col}_small")
        .join(
            with_suffix(items, "large", item_keys), [f"{member_col}_large", *item_keys]
        )
    )
