"""Process batches of requests in a single job, sharing computation between requests for the same snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from fundtrail.functions.numbers import null_to_zero
from fundtrail.operators.comparison import DATE_PAIR, count_changes
from fundtrail.operators.snapshots import (
    DEFAULT_TOP_N,
    TOP_COLUMNS,
    fund_window,
    top_holdings_order,
    join_snapshot_rows,
    count_snapshot_rows,
)
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize_and_measure
from fundtrail.scaling.ordering import top_n_per_group
from fundtrail.schema import SNAPSHOT_KEY

_LOOKUP_KEY = ["etf_code", "wanted_date"]


def get_requested_top_holdings(holdings: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, return the fund's `top_n` holdings by weight on the exact `wanted_date`.

    A null date selects the latest snapshot. A null `top_n` defaults to ten; a negative one omits the last |n| rows.
    """
    is_latest = lead("date_of_pull").over(fund_window()).isNull()
    lookup_dates = when(is_latest, array("date_of_pull", lit(None))).otherwise(
        array("date_of_pull")
    )
    snapshots = count_snapshot_rows(holdings).withColumn("answers_to", lookup_dates)

    top_n = coalesce("top_n", lit(DEFAULT_TOP_N))
    num_holdings = col("num_holdings")
    max_rank = when(top_n < 0, num_holdings + top_n).otherwise(
        least(top_n, num_holdings)
    )
    resolved_requests, metrics = materialize_and_measure(
        join_null_safe(
            requests,
            snapshots.withColumn("wanted_date", explode("answers_to")),
            _LOOKUP_KEY,
        )
        .select("request_id", *SNAPSHOT_KEY, max_rank.alias("last_place"))
        .filter(col("last_place") > 0),
        deepest=null_to_zero(F.max("last_place")),
    )
    requested_holdings = join_snapshot_rows(
        holdings, resolved_requests.select(*SNAPSHOT_KEY).distinct()
    )
    ranked = top_n_per_group(
        requested_holdings,
        SNAPSHOT_KEY,
        [*top_holdings_order(), "id"],
        metrics["deepest"],
    )

    # Bucket the range join by rank, with buckets that widen as the rank grows. Small requests avoid joining
    # against a whole snapshot, and large ones are spread across many tasks.
    rank_buckets = sequence(lit(1), floor(sqrt("last_place")))
    return (
        ranked.withColumn("band", floor(sqrt("place")))
        .join(
            resolved_requests.withColumn("band", explode(rank_buckets)),
            [*SNAPSHOT_KEY, "band"],
        )
        .filter(col("place") <= col("last_place"))
        .select("request_id", *TOP_COLUMNS)
    )


def get_holdings_as_of(holdings: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, summarize the fund's last snapshot on or before `wanted_date` (the latest if null).

    The as-of join unions distinct requests with snapshots, so each fund's window has at most two rows per day.
    """
    totals = holdings.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("num_holdings"),
        F.sum("market_value").alias("total_market_value"),
    )
    snapshots = totals.select(
        "etf_code",
        col("date_of_pull").alias("wanted_date"),
        struct("date_of_pull", "num_holdings", "total_market_value").alias("snapshot"),
    )
    timeline = snapshots.unionByName(
        requests.select(*_LOOKUP_KEY).distinct(), allowMissingColumns=True
    )
    as_of_window = Window.partitionBy("etf_code").orderBy(asc_nulls_last("wanted_date"))
    forward_filled = timeline.withColumn(
        "current", last("snapshot", ignorenulls=True).over(as_of_window)
    )
    return join_null_safe(
        requests, forward_filled.filter(col("snapshot").isNull()), _LOOKUP_KEY
    ).select(
        "request_id",
        "current.date_of_pull",
        datediff("wanted_date", "current.date_of_pull").alias("age_days"),
        null_to_zero("current.num_holdings").alias("num_holdings"),
        "current.total_market_value",
    )


def compare_requested_snapshots(holdings: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, count the fund's compared pairs and new, removed and changed holdings between two dates.

    `date1` is the baseline even if it is the later date. A comparison and its reverse are computed only once.
    """
    normalized_requests = requests.withColumns(
        {"old_date": least("date1", "date2"), "new_date": greatest("date1", "date2")}
    )
    counts = count_changes(holdings, normalized_requests.select(*DATE_PAIR).distinct())
    is_reversed = col("date1") > col("date2")
    num_new = null_to_zero("new_holdings")
    num_removed = null_to_zero("removed_holdings")
    return normalized_requests.join(counts, DATE_PAIR, "left").select(
        "compare_id",
        null_to_zero("num_pairs").alias("num_pairs"),
        when(is_reversed, num_removed).otherwise(num_new).alias("new_holdings"),
        when(is_reversed, num_new).otherwise(num_removed).alias("removed_holdings"),
        null_to_zero("changed_holdings").alias("changed_holdings"),
    )
