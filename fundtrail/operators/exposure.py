"""Fund exposure by country, sector and maturity, plus concentration metrics.

These are all grouped sums, which Spark partially aggregates in each task before the shuffle, so skew toward
one fund or country adds no extra cost.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    lag,
    last_day,
    least,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from fundtrail.functions.dates import as_date, parse_maturity_date, month_start
from fundtrail.functions.numbers import round_float_noise, null_to_zero
from fundtrail.functions.text import has_value, normalized_location
from fundtrail.operators.snapshots import (
    DEFAULT_TOP_N,
    fund_window,
    filter_by_fund,
    filter_by_dates,
    join_snapshot_rows,
)
from fundtrail.scaling.ordering import top_n_per_group
from fundtrail.schema import MONTHLY_REPORT, POSITION_KEY, SNAPSHOT_KEY

# Indexed by Spark's grouping_id over (country, sector).
_ROLLUP_LEVELS = ["country_sector", "country", "sector", "total"]


def country_exposure(
    holdings: DataFrame, etf_code: str | None = None, location: str | None = None
) -> DataFrame:
    """Return the total weight, row count and unweighted mean yield per fund, exact location and date.

    Dates on which the fund has no holdings in a location are omitted. The result is sorted by date when both
    `etf_code` and `location` are given. Without those filters, streaming DataFrames are also supported.
    """
    location_filter = (
        col("location").isNotNull() if location is None else col("location") == location
    )
    exposure = (
        filter_by_fund(holdings, etf_code)
        .filter(location_filter)
        .groupBy("etf_code", "location", "date_of_pull")
        .agg(_total_weight(), _num_holdings(), _avg_ytm())
    )
    return (
        exposure.orderBy("date_of_pull")
        if etf_code and location is not None
        else exposure
    )


def country_exposure_shift(
    holdings: DataFrame, old_date: date | str, new_date: date | str
) -> DataFrame:
    """Return the change in weight per location for funds with a snapshot on both dates.

    `entered_weight` and `exited_weight` are the contributions of positions that the fund holds on only one of
    the dates. A position that merely changes location counts toward neither.
    """
    is_old, is_new = (
        col("date_of_pull") == as_date(day) for day in (old_date, new_date)
    )
    position_weights = (
        filter_by_dates(holdings, [old_date, new_date])
        .groupBy("etf_code", *POSITION_KEY, "location")
        .agg(
            F.sum(when(is_old, null_to_zero("weight_pct"))).alias("old"),
            F.sum(when(is_new, null_to_zero("weight_pct"))).alias("new"),
        )
    )
    # Partitions of both windows have one row per location. A date's sum is null if and only if it has no rows.
    by_position = Window.partitionBy("etf_code", *POSITION_KEY)
    by_fund = Window.partitionBy("etf_code")
    position_changes = position_weights.withColumns(
        {
            "entered": when(count("old").over(by_position) == 0, col("new")),
            "exited": when(count("new").over(by_position) == 0, col("old")),
        }
    )
    location_totals = position_changes.groupBy("etf_code", "location").agg(
        *(F.sum(column).alias(column) for column in ("old", "new", "entered", "exited"))
    )
    return (
        location_totals.withColumn(
            "on_both", least(count("old").over(by_fund), count("new").over(by_fund)) > 0
        )
        .filter(col("on_both") & col("location").isNotNull())
        .select(
            "etf_code",
            "location",
            round_float_noise(null_to_zero("old")).alias("weight_old"),
            round_float_noise(null_to_zero("new")).alias("weight_new"),
            round_float_noise(null_to_zero("new") - null_to_zero("old")).alias(
                "weight_change"
            ),
            round_float_noise(null_to_zero("entered")).alias("entered_weight"),
            round_float_noise(null_to_zero("exited")).alias("exited_weight"),
        )
    )


def exposure_rollup(holdings: DataFrame) -> DataFrame:
    """Roll up market value across all funds per date: by country and sector, by country, by sector and in total."""
    date_col = "date_of_pull"
    group_cols = ["date_of_pull", "country", "sector"]
    return (
        holdings.withColumn("country", normalized_location())
        .groupingSets(
            [group_cols, [date_col, "country"], [date_col, "sector"], [date_col]],
            *group_cols,
        )
        .agg(
            get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            _num_holdings(),
            count_distinct("etf_code").alias("num_funds"),
            F.round(F.sum("market_value"), 2).alias("total_market_value"),
        )
        .select(
            date_col,
            "level",
            "country",
            "sector",
            "num_holdings",
            "num_funds",
            "total_market_value",
        )
    )


def maturity_ladder(holdings: DataFrame) -> DataFrame:
    """Aggregate each snapshot by maturity year. Rows without a maturity date, such as perpetuals, get a null year."""
    return holdings.groupBy(
        *SNAPSHOT_KEY, year(parse_maturity_date()).alias("maturity_year")
    ).agg(_num_holdings(), _total_weight(), _avg_ytm())


def fund_daily_profile(holdings: DataFrame) -> DataFrame:
    """Return each snapshot's weighted yield and concentration, using only rows with a positive weight.

    `effective_holdings` is the number of equally weighted positions that would have the same concentration.
    """
    weight = col("weight_pct")
    long_positions = holdings.filter(weight > 0)
    weight_with_yield = F.sum(when(col("ytm_pct").isNotNull(), weight))
    totals = long_positions.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(weight).alias("long_weight"),
        (F.sum(weight * col("ytm_pct")) / weight_with_yield).alias("weighted_ytm"),
        try_divide(F.sum(weight) ** 2, F.sum(weight * weight)).alias(
            "effective_holdings"
        ),
    )
    top_ten = top_n_per_group(
        long_positions, SNAPSHOT_KEY, [weight.desc()], DEFAULT_TOP_N
    )
    top_weights = top_ten.groupBy(*SNAPSHOT_KEY).agg(F.sum(weight).alias("top_weight"))
    return totals.join(top_weights, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "long_weight",
        "weighted_ytm",
        (col("top_weight") / col("long_weight")).alias("top_ten_share"),
        "effective_holdings",
    )


def monthly_fund_report(
    holdings: DataFrame, funds: DataFrame, month: date | str | None = None
) -> DataFrame:
    """Summarize each fund's latest snapshot per month, optionally only for the month that contains `month`."""
    if month is not None:
        target_month = lit(as_date(month).replace(day=1))
        in_date_range = col("date_of_pull").between(
            add_months(target_month, -1), last_day(target_month)
        )
        return monthly_fund_report(holdings.filter(in_date_range), funds).filter(
            col("month") == target_month
        )

    closing_snapshots = (
        holdings.select(*SNAPSHOT_KEY)
        .distinct()
        .groupBy("etf_code", month_start("date_of_pull").alias("month"))
        .agg(
            count("*").alias("num_snapshots"),
            F.max("date_of_pull").alias("date_of_pull"),
        )
    )
    location_totals = (
        join_snapshot_rows(holdings, closing_snapshots)
        .groupBy(*closing_snapshots.columns, "location")
        .agg(
            _num_holdings(),
            _total_weight(),
            F.sum("market_value").alias("market_value"),
            F.sum("ytm_pct").alias("yield_sum"),
            count("ytm_pct").alias("yields"),
        )
    )
    location_sort_key = when(
        has_value("location"), struct(-null_to_zero("total_weight"), "location")
    )
    report = location_totals.groupBy(*closing_snapshots.columns).agg(
        F.sum("num_holdings").alias("num_holdings"),
        F.sum("market_value").alias("total_market_value"),
        try_divide(F.sum("yield_sum"), F.sum("yields")).alias("avg_ytm"),
        F.min(location_sort_key)["location"].alias("top_location"),
    )
    is_consecutive = lag("month").over(fund_window()) == add_months("month", -1)
    ytm_change = when(
        is_consecutive,
        round_float_noise(col("avg_ytm") - lag("avg_ytm").over(fund_window())),
    )
    return (
        report.withColumn("ytm_change", ytm_change)
        .join(
            funds.select("etf_code", col("name").alias("fund_name")), "etf_code", "left"
        )
        .withColumnRenamed("date_of_pull", "closing_date")
        .select(*MONTHLY_REPORT.names)
    )


def _total_weight() -> Column:
    return round_float_noise(F.sum("weight_pct")).alias("total_weight")


def _num_holdings() -> Column:
    return count("*").alias("num_holdings")


def _avg_ytm() -> Column:
    return avg("ytm_pct").alias("avg_ytm")
