"""Compare a fund's holdings between two dates.

Old and new rows are matched by a null-safe full outer join on ticker and name. Rows without a ticker may share a
name, so m old and n new rows of one position produce m x n pairs; an unmatched row is paired with nulls.
Counts never materialize those pairs, and top changes first prune skewed positions to their extreme weights.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fundtrail.functions.dates import as_date
from fundtrail.functions.numbers import null_to_zero
from fundtrail.operators.snapshots import (
    prefilter_snapshots,
    filter_by_fund,
    filter_by_dates,
    count_snapshot_rows,
)
from fundtrail.scaling.joins import (
    TILE_KEY,
    join_in_shuffle,
    join_null_safe,
    tile,
    with_suffix,
)
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.scaling.ordering import top_n_per_group
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.session import (
    max_group_rows,
    max_tile_side,
    num_partitions_for,
    shuffle_partitions,
)

CHANGE_COUNTS = ["new_holdings", "removed_holdings", "changed_holdings"]
DATE_PAIR = ["etf_code", "old_date", "new_date"]

_JOIN_KEY = ["etf_code", *POSITION_KEY]
_DIFF_COLUMNS = [
    "name",
    "ticker",
    "location_new",
    "weight_pct_old",
    "weight_pct_new",
    "weight_change",
    "ytm_pct_old",
    "ytm_pct_new",
    "ytm_change",
]
# Weights within this tolerance, relative to the largest weight, can produce the same floating-point difference.
_FLOAT_TOLERANCE = 1e-15


def snapshot_diff(
    holdings: DataFrame,
    old_date: date | str,
    new_date: date | str,
    etf_code: str | None = None,
) -> DataFrame:
    """Return every row pair with its weight and yield change, ordered by fund and descending absolute weight change.

    A null weight counts as zero in `weight_change`, while a null yield makes `ytm_change` null.
    """
    old, new = _get_old_and_new_snapshots(
        filter_by_fund(holdings, etf_code), old_date, new_date
    )
    pairs = _join_snapshots(old, new, _find_skewed_positions(old, new))
    sorted_pairs = pairs.orderBy(
        "etf_code", F.abs("weight_change").desc(), "id_old", "id_new"
    )
    return sorted_pairs.select("etf_code", *_DIFF_COLUMNS)


def top_weight_changes(
    holdings: DataFrame,
    old_date: date | str,
    new_date: date | str,
    top_n: int = 20,
    etf_code: str | None = None,
) -> DataFrame:
    """Return the first `top_n` rows of each fund's `snapshot_diff`, breaking ties on every output column."""
    old, new = _get_old_and_new_snapshots(
        filter_by_fund(holdings, etf_code), old_date, new_date
    )
    skewed_keys = _find_skewed_positions(old, new)
    if skewed_keys is not None:
        old = _prune_top_n_candidates(
            old, skewed_keys, "weight_pct_old", ["ytm_pct_old"], top_n
        )
        new = _prune_top_n_candidates(
            new, skewed_keys, "weight_pct_new", ["location_new", "ytm_pct_new"], top_n
        )
        skewed_keys = _find_skewed_positions(old, new)
    tiebreakers = [
        asc_nulls_last(column)
        for column in _DIFF_COLUMNS
        if not column.endswith("_change")
    ]
    top_changes = top_n_per_group(
        _join_snapshots(old, new, skewed_keys),
        ["etf_code"],
        [F.abs("weight_change").desc(), *tiebreakers],
        top_n,
    )
    return top_changes.select("etf_code", "place", *_DIFF_COLUMNS)


def snapshot_diff_summary(
    holdings: DataFrame,
    old_date: date | str,
    new_date: date | str,
    etf_code: str | None = None,
) -> DataFrame:
    """Count each fund's new, removed and changed pairs.

    A pair is new if its old weight is null, removed if its new weight is null, and changed if the two differ,
    treating null as zero. The counts therefore overlap and include positions held with a null weight.
    """
    rows = filter_by_dates(
        filter_by_fund(holdings, etf_code), [old_date, new_date]
    ).withColumns(
        {
            "old_date": lit(as_date(old_date)),
            "new_date": lit(as_date(new_date)),
            "copies": lit(1),
        }
    )
    return _count_pairs(rows, ["etf_code"]).drop("num_pairs")


def count_changes(holdings: DataFrame, date_pairs: DataFrame) -> DataFrame:
    """Return `num_pairs` and the `snapshot_diff_summary` counts for many distinct `DATE_PAIR`s at once.

    A date pair is omitted if the fund has no rows on either date. A snapshot is replicated once per date pair that
    references it, but only after the shuffle, in the task that counts those pairs. If that exceeds the per-task
    row limit, the snapshot is split into hash buckets (stripes) to count its date pairs instead.
    """
    spark = holdings.sparkSession
    pull_date = explode(array_distinct(array("old_date", "new_date")))
    pair_snapshots, metrics = materialize_and_measure(
        date_pairs.select(*DATE_PAIR, pull_date.alias("date_of_pull")),
        dates=collect_set("date_of_pull"),
    )
    rows = prefilter_snapshots(
        filter_by_dates(holdings, metrics["dates"]), pair_snapshots
    ).select(*SNAPSHOT_KEY, *POSITION_KEY, "weight_pct")
    snapshot_counts = materialize(count_snapshot_rows(rows))
    num_stripes = least(
        ceil(F.sum("num_holdings") / max_group_rows(spark)), F.max("num_holdings")
    )
    large_snapshots = (
        snapshot_counts.join(pair_snapshots, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY)
        .agg(num_stripes.alias("stripes"))
        .filter(col("stripes") > 1)
    )
    if large_snapshots.isEmpty():
        return _count_by_time_range(rows, pair_snapshots, snapshot_counts)

    large_snapshots = materialize(large_snapshots)
    skewed_pairs = pair_snapshots.join(
        large_snapshots, SNAPSHOT_KEY, "left_semi"
    ).select(*DATE_PAIR)
    striped_counts = _count_in_stripes(
        rows,
        materialize(
            join_null_safe(pair_snapshots, skewed_pairs, DATE_PAIR, "left_semi")
        ),
        large_snapshots,
    )
    return striped_counts.union(
        _count_by_time_range(
            rows,
            join_null_safe(pair_snapshots, skewed_pairs, DATE_PAIR, "left_anti"),
            snapshot_counts,
        )
    )


def _count_by_time_range(
    rows: DataFrame, pair_snapshots: DataFrame, snapshot_counts: DataFrame
) -> DataFrame:
    """Count each fund's date pairs in task-sized time ranges, shuffling a row once to each range that needs it."""
    spark = rows.sparkSession
    is_referenced = coalesce("old_date", "new_date").isNotNull()
    # Both snapshots of a date pair tie in this ordering, so they get the same running total and time range.
    date_window = Window.partitionBy("etf_code").orderBy(
        coalesce("new_date", "date_of_pull"), "old_date"
    )
    range_id = floor(F.sum("num_holdings").over(date_window) / max_group_rows(spark))
    snapshot_refs, metrics = materialize_and_measure(
        snapshot_counts.join(pair_snapshots, SNAPSHOT_KEY, "left").withColumn(
            "stretch", range_id
        ),
        rows=F.sum(when(is_referenced | (col("stretch") == 0), col("num_holdings"))),
        last=F.max("stretch"),
    )
    assigned_rows = (
        _assign_time_ranges(rows, snapshot_refs, is_referenced)
        if metrics["last"]
        else rows.withColumn("stretch", lit(0))
    )
    join_keys = [*SNAPSHOT_KEY, "stretch"]
    num_partitions = num_partitions_for(spark, metrics["rows"])
    pairs = (
        snapshot_refs.filter(is_referenced)
        .groupBy(*join_keys)
        .agg(collect_list(struct("old_date", "new_date")).alias("pairs"))
    )
    joined = join_in_shuffle(
        assigned_rows,
        pairs,
        join_keys,
        lambda df: df.repartition(num_partitions, "etf_code", "stretch"),
    )
    replicated = joined.select(
        *assigned_rows.columns, inline("pairs"), lit(1).alias("copies")
    )
    return _count_pairs(replicated, [*DATE_PAIR, "stretch"]).drop("stretch")


def _assign_time_ranges(
    rows: DataFrame, snapshot_refs: DataFrame, is_referenced: Column
) -> DataFrame:
    # List only snapshots beyond their fund's first time range, so small funds do not make this too big to broadcast.
    range_lookup = materialize(
        snapshot_refs.groupBy(*SNAPSHOT_KEY)
        .agg(
            collect_set(when(is_referenced, col("stretch"))).alias("stretches"),
            F.max("stretch").alias("last"),
        )
        .filter(col("last") > 0)
        .drop("last")
    )
    range_id = explode(coalesce("stretches", array(lit(0))))
    return rows.join(range_lookup, SNAPSHOT_KEY, "left").select(
        *rows.columns, range_id.alias("stretch")
    )


def _count_in_stripes(
    rows: DataFrame, pair_snapshots: DataFrame, large_snapshots: DataFrame
) -> DataFrame:
    """Count changes by pre-aggregating large snapshots on position and weight and joining date pairs per stripe."""
    spark = rows.sparkSession
    join_keys = [*SNAPSHOT_KEY, "stripe"]
    striped = (
        rows.join(large_snapshots, SNAPSHOT_KEY)
        .withColumn(
            "stripe", pmod(xxhash64(*POSITION_KEY, "weight_pct"), col("stripes"))
        )
        .groupBy(*join_keys, *POSITION_KEY, "weight_pct")
        .agg(count("*").alias("copies"))
        # An explicit partition count stops AQE from coalescing small partitions before the join replicates their rows.
        .repartition(shuffle_partitions(spark), *join_keys)
        .join(
            pair_snapshots.join(large_snapshots, SNAPSHOT_KEY).withColumn(
                "stripe", explode(expr("sequence(0, stripes - 1)"))
            ),
            join_keys,
        )
    )
    unstriped = (
        rows.join(large_snapshots, SNAPSHOT_KEY, "left_anti")
        .join(pair_snapshots, SNAPSHOT_KEY)
        .withColumn("copies", lit(1))
    )
    return _count_pairs(unstriped.union(striped.select(*unstriped.columns)), DATE_PAIR)


def _count_pairs(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count pairs by multiplying row counts. Each row represents `copies` rows on `old_date`, `new_date` or both."""
    old_copies, new_copies = (
        (col("date_of_pull") == col(date_col)).cast("long") * col("copies")
        for date_col in DATE_PAIR[1:]
    )
    is_null_weight = col("weight_pct").isNull().cast("long")
    by_weight = rows.groupBy(
        *group_cols, *POSITION_KEY, null_to_zero("weight_pct").alias("weight")
    ).agg(
        F.sum(old_copies).alias("old_rows"),
        F.sum(new_copies).alias("new_rows"),
        F.sum(old_copies * is_null_weight).alias("old_unknown"),
        F.sum(new_copies * is_null_weight).alias("new_unknown"),
    )
    old_count = col("old_rows")
    new_count = col("new_rows")
    by_position = by_weight.groupBy(*group_cols, *POSITION_KEY).agg(
        *(
            F.sum(column).alias(column)
            for column in ("old_rows", "new_rows", "old_unknown", "new_unknown")
        ),
        F.sum(old_count * new_count).alias("equal_pairs"),
        F.sum((old_count + new_count) * (col("weight") == 0).cast("long")).alias(
            "weightless_rows"
        ),
    )
    # As in a full outer join, an empty side counts as one row with a null weight.
    old_padded = greatest(old_count, lit(1))
    new_padded = greatest(new_count, lit(1))
    old_nulls = col("old_unknown") + old_padded - old_count
    new_nulls = col("new_unknown") + new_padded - new_count
    unchanged = when(least(old_count, new_count) > 0, col("equal_pairs")).otherwise(
        col("weightless_rows")
    )
    return by_position.groupBy(*group_cols).agg(
        F.sum(old_padded * new_padded).alias("num_pairs"),
        F.sum(old_nulls * new_padded).alias("new_holdings"),
        F.sum(new_nulls * old_padded).alias("removed_holdings"),
        F.sum(old_padded * new_padded - unchanged).alias("changed_holdings"),
    )


def _get_old_and_new_snapshots(
    holdings: DataFrame, old_date: date | str, new_date: date | str
) -> tuple[DataFrame, DataFrame]:
    old = filter_by_dates(holdings, [old_date]).select(
        *_JOIN_KEY, "id", "weight_pct", "ytm_pct"
    )
    new = filter_by_dates(holdings, [new_date]).select(
        *_JOIN_KEY, "id", "weight_pct", "ytm_pct", "location"
    )
    return with_suffix(old, "old", _JOIN_KEY), with_suffix(new, "new", _JOIN_KEY)


def _find_skewed_positions(old: DataFrame, new: DataFrame) -> DataFrame | None:
    """Return the positions with too many rows on either side to join in one task, or None if there are none."""
    combined = old.unionByName(new, allowMissingColumns=True)
    counts = combined.groupBy(*_JOIN_KEY).agg(
        count("id_old").alias("old_rows"),
        count("id_new").alias("new_rows"),
        null_to_zero(F.max(F.abs(coalesce("weight_pct_old", "weight_pct_new")))).alias(
            "largest_weight"
        ),
    )
    skewed_keys = counts.filter(
        greatest("old_rows", "new_rows") > max_tile_side(old.sparkSession)
    )
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def _join_snapshots(
    old: DataFrame, new: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    pairs = (
        join_null_safe(old, new, _JOIN_KEY, "full")
        if skewed_keys is None
        else _join_skewed_positions(old, new, skewed_keys)
    )
    return pairs.withColumns(
        {
            "weight_change": null_to_zero("weight_pct_new")
            - null_to_zero("weight_pct_old"),
            "ytm_change": col("ytm_pct_new") - col("ytm_pct_old"),
        }
    )


def _join_skewed_positions(
    old: DataFrame, new: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Join with skewed keys salted into tiles, since Spark cannot split a skewed full outer join automatically."""

    def assign_tiles(
        rows: DataFrame, side: str, suffix: str, other_suffix: str
    ) -> DataFrame:
        row_count = col(f"{suffix}_rows")
        other_row_count = col(f"{other_suffix}_rows")
        with_counts = join_null_safe(rows, skewed_keys, _JOIN_KEY, "left")
        return tile(
            with_counts, side, col(f"id_{suffix}"), row_count, other_row_count
        ).select(
            *rows.columns,
            *TILE_KEY,
            (null_to_zero(other_row_count) > 0).alias(f"has_{other_suffix}"),
        )

    pairs = join_null_safe(
        assign_tiles(old, "left", "old", "new"),
        assign_tiles(new, "right", "new", "old"),
        _JOIN_KEY + TILE_KEY,
        "full",
    )
    # Drop rows that are unmatched within a tile but whose position has matches in other tiles.
    return pairs.filter(
        (col("id_new").isNotNull() | ~col("has_new"))
        & (col("id_old").isNotNull() | ~col("has_old"))
    )


def _prune_top_n_candidates(
    df: DataFrame,
    skewed_keys: DataFrame,
    weight_col: str,
    tiebreak_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Drop the rows of skewed positions that cannot appear in the `n` largest changes.

    For any matching row, the largest changes come from the position's `n` lowest or `n` highest weights, so only
    those and weights within floating-point tolerance are kept. Equal weights are ordered by `tiebreak_cols`.
    """
    tiebreakers = [asc_nulls_last(column) for column in tiebreak_cols]
    rows = materialize(
        top_n_per_group(
            join_null_safe(df, skewed_keys, _JOIN_KEY),
            [*_JOIN_KEY, weight_col],
            tiebreakers,
            n,
        )
    )
    weight = null_to_zero(weight_col)
    low_cutoffs = (
        top_n_per_group(rows, _JOIN_KEY, [weight.asc()], n)
        .groupBy(*_JOIN_KEY)
        .agg(F.max(weight).alias("light"))
    )
    high_cutoffs = (
        top_n_per_group(rows, _JOIN_KEY, [weight.desc()], n)
        .groupBy(*_JOIN_KEY)
        .agg(F.min(weight).alias("heavy"))
    )
    tolerance = col("largest_weight") * _FLOAT_TOLERANCE
    candidates = join_null_safe(
        join_null_safe(rows, low_cutoffs, _JOIN_KEY), high_cutoffs, _JOIN_KEY
    ).filter(
        (weight <= col("light") + tolerance) | (weight >= col("heavy") - tolerance)
    )
    return materialize(candidates.select(*df.columns)).union(
        join_null_safe(df, skewed_keys, _JOIN_KEY, "left_anti")
    )
