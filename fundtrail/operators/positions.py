"""Track position changes between a fund's consecutive snapshots, regardless of the time between them.

Rows are aggregated per snapshot and position, with null-safe keys and null weights treated as zero. A window
partition for one fund and position therefore has at most one row per day, regardless of fund size or duplicates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from fundtrail.functions.dates import month_start
from fundtrail.functions.numbers import round_float_noise, null_to_zero
from fundtrail.operators.snapshots import DEFAULT_TOP_N, build_snapshot_calendar
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.scaling.ordering import number_rows
from fundtrail.schema import POSITION_KEY, SNAPSHOT_KEY
from fundtrail.session import max_group_rows


def position_window() -> WindowSpec:
    """Return a date-ordered window per fund and position. Expects one row per snapshot and position."""
    return Window.partitionBy("etf_code", *POSITION_KEY).orderBy("date_of_pull")


def build_position_change_feed(holdings: DataFrame) -> DataFrame:
    """Return the positions added, removed or reweighted in each snapshot.

    Replaying the feed in date order on a fund's first snapshot reconstructs the weights of every later one.
    """
    old_weight = col("weight_old")
    new_weight = col("weight_new")
    change_type = (
        when(old_weight.isNull(), "added")
        .when(new_weight.isNull(), "removed")
        .otherwise("reweighted")
    )
    return (
        _pair_consecutive_values(
            _build_weight_series(holdings).withColumn(
                "weight", round_float_noise("weight")
            ),
            "weight",
        )
        .filter(~old_weight.eqNullSafe(new_weight))
        .select(
            *SNAPSHOT_KEY,
            *POSITION_KEY,
            "previous_date",
            change_type.alias("change"),
            old_weight,
            new_weight,
        )
    )


def compute_snapshot_turnover(holdings: DataFrame) -> DataFrame:
    """Return `turnover_pct`, `entries` and `exits` for each snapshot after a fund's first."""
    old_weight = null_to_zero("weight_old")
    new_weight = null_to_zero("weight_new")
    # Check equality first, because an unchanged infinite weight would otherwise produce NaN.
    abs_change = when(old_weight == new_weight, 0.0).otherwise(
        F.abs(new_weight - old_weight)
    )
    return (
        _pair_consecutive_values(_build_weight_series(holdings), "weight")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            (F.sum(abs_change) / 2).alias("turnover_pct"),
            count_if(col("weight_old").isNull()).alias("entries"),
            count_if(col("weight_new").isNull()).alias("exits"),
        )
    )


def compute_fund_turnover(holdings: DataFrame) -> DataFrame:
    """Return each fund's monthly turnover (half the total absolute weight change) and entry and exit counts."""
    return (
        compute_snapshot_turnover(holdings)
        .groupBy("etf_code", month_start("date_of_pull").alias("month"))
        .agg(
            count("*").alias("num_steps"),
            round_float_noise(F.sum("turnover_pct")).alias("turnover_pct"),
            F.sum("entries").alias("entries"),
            F.sum("exits").alias("exits"),
        )
    )


def find_holding_periods(holdings: DataFrame) -> DataFrame:
    """Return each run of consecutive snapshots in which a fund holds a position; `exit_date` is null if ongoing."""
    is_after_gap = lag("date_of_pull").over(position_window()) != col("previous_date")
    return (
        _build_weight_series(holdings)
        .withColumn("after_gap", is_after_gap)
        .withColumn("spell", count_if("after_gap").over(position_window()))
        .groupBy("etf_code", *POSITION_KEY, "spell")
        .agg(
            F.min("date_of_pull").alias("first_date"),
            F.max("date_of_pull").alias("last_date"),
            count("*").alias("num_snapshots"),
            max_by("next_date", "date_of_pull").alias("exit_date"),
        )
        .drop("spell")
    )


def find_top_position_changes(
    holdings: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the positions that enter or leave a fund's `top_n` by weight, with their old and new ranks."""
    calendar, metrics = materialize_and_measure(
        build_snapshot_calendar(holdings), largest=null_to_zero(F.max("num_holdings"))
    )
    fits_in_partition = metrics["largest"] <= max_group_rows(holdings.sparkSession)
    weights = _sum_position_weights(holdings).withColumn(
        "weight", round_float_noise("weight")
    )
    sort_order = [desc("weight"), asc_nulls_last("name"), asc_nulls_last("ticker")]
    ranked = number_rows(
        weights, SNAPSHOT_KEY, sort_order, "place", fits_in_partition
    ).join(calendar, SNAPSHOT_KEY)
    was_top, is_top = (
        (col(column) <= top_n).eqNullSafe(True) for column in ("place_old", "place_new")
    )
    changes = _pair_consecutive_values(ranked, "place").filter(was_top != is_top)
    return changes.select(*SNAPSHOT_KEY, *POSITION_KEY, "place_old", "place_new")


def _sum_position_weights(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*SNAPSHOT_KEY, *POSITION_KEY).agg(
        F.sum(null_to_zero("weight_pct")).alias("weight")
    )


def _build_weight_series(holdings: DataFrame) -> DataFrame:
    """Return each position's `weight` per snapshot, joined to the fund's calendar, shuffling most rows only once.

    The store only allows duplicates with a null ticker or name, so only those rows are pre-aggregated.
    Any other duplicates, which can occur in external data, are summed in the window.
    """
    has_null_key = col("ticker").isNull() | col("name").isNull()
    keyed_rows = holdings.filter(~has_null_key).select(
        *SNAPSHOT_KEY, *POSITION_KEY, null_to_zero("weight_pct").alias("weight")
    )
    window = position_window()
    return (
        keyed_rows.union(_sum_position_weights(holdings.filter(has_null_key)))
        .join(
            materialize(build_snapshot_calendar(holdings).drop("num_holdings")),
            SNAPSHOT_KEY,
        )
        .withColumns(
            {
                "weight": F.sum("weight").over(
                    window.rangeBetween(Window.currentRow, Window.currentRow)
                ),
                "repeats": lag("date_of_pull")
                .over(window)
                .eqNullSafe(col("date_of_pull")),
            }
        )
        .filter(~col("repeats"))
    )


def _pair_consecutive_values(series: DataFrame, column: str) -> DataFrame:
    """Return `<column>_old` and `<column>_new` for each position in either of two consecutive snapshots.

    The value is null where the position is absent. A single sort replaces a full outer self-join: each row
    emits a record for its own snapshot, plus an exit record if the position is missing from the next one.
    """
    window = position_window()
    pull_date = col("date_of_pull")
    value = col(column)
    previous_date = col("previous_date")
    next_date = col("next_date")
    annotated = series.withColumns(
        {
            "before": when(
                lag(pull_date).over(window) == previous_date, lag(value).over(window)
            ),
            "leaves": ~lead(pull_date).over(window).eqNullSafe(next_date),
        }
    )

    def build_transition(
        old_date: Column, new_date: Column, old_value: Column, new_value: Column
    ) -> Column:
        return struct(
            new_date.alias("date_of_pull"),
            old_date.alias("previous_date"),
            old_value.alias(f"{column}_old"),
            new_value.alias(f"{column}_new"),
        )

    current_record = build_transition(previous_date, pull_date, col("before"), value)
    exit_record = when(
        col("leaves"), build_transition(pull_date, next_date, value, lit(None))
    )
    transitions = annotated.select(
        "etf_code", *POSITION_KEY, inline(array(current_record, exit_record))
    )
    return transitions.filter(previous_date.isNotNull())
