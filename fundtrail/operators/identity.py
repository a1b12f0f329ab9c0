"""Entity resolution for bonds that appear under different tickers and names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from fundtrail.functions.dates import parse_maturity_date
from fundtrail.functions.numbers import is_finite
from fundtrail.functions.text import has_value, words
from fundtrail.scaling.components import find_connected_components, with_root
from fundtrail.scaling.joins import tiled_join, with_suffix
from fundtrail.scaling.lineage import materialize
from fundtrail.scaling.ordering import exact_median
from fundtrail.schema import POSITION_KEY

_TOKEN_KEY = ["maturity_date", "word"]
_EPSILON = 1e-9


def group_bond_identities(holdings: DataFrame) -> DataFrame:
    """Group (ticker, name) labels into connected components linked by a shared ticker or name.

    Each group is identified by its minimum ticker and includes its label count and first and last seen dates.
    """
    labels = materialize(
        holdings.filter(has_value("ticker") & has_value("name"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.min("date_of_pull").alias("first_seen"),
            F.max("date_of_pull").alias("last_seen"),
        )
    )
    # Link each ticker to the minimum ticker with the same name, to avoid creating an edge for every pair.
    edges = labels.join(
        labels.groupBy("name").agg(F.min("ticker").alias("least_ticker")), "name"
    )
    grouped_labels = with_root(
        labels,
        find_connected_components(edges, "ticker", "least_ticker"),
        "ticker",
        "group_ticker",
    )
    group_stats = grouped_labels.groupBy("group_ticker").agg(
        count("*").alias("group_size"),
        F.min("first_seen").alias("first_date"),
        F.max("last_seen").alias("last_date"),
    )
    return grouped_labels.join(group_stats, "group_ticker").select(
        *POSITION_KEY, *group_stats.columns
    )


def linked_bond_history(
    holdings: DataFrame, ticker: str | None = None, max_price: float = 250.0
) -> DataFrame:
    """Return a daily time series across all funds for each identity group, or only for the one containing `ticker`.

    Unlike a lookup by ticker or name, the series continues when a provider changes either. Price and yield are
    medians across funds. Prices outside (0, `max_price`] per 100 of face value are treated as errors: they are
    excluded and counted in `implausible_prices`, so a bad price cannot distort the series even if it is the
    only one that day.
    """
    groups = group_bond_identities(holdings).select(*POSITION_KEY, "group_ticker")
    if ticker:
        groups = groups.join(
            groups.filter(col("ticker") == ticker).select("group_ticker").distinct(),
            "group_ticker",
        )
    daily_key = ["group_ticker", "date_of_pull"]
    is_plausible = (col("price") > 0) & (col("price") <= max_price)
    quotes = holdings.join(materialize(groups), POSITION_KEY).select(
        *daily_key, "market_value", "price", "ytm_pct"
    )
    quotes = materialize(quotes, bulk=True)
    series = quotes.groupBy(*daily_key).agg(
        count("*").alias("num_holdings"),
        F.sum("market_value").alias("total_market_value"),
        count_if(~is_plausible).alias("implausible_prices"),
    )
    for name, column, is_valid in (
        ("median_price", "price", is_plausible),
        ("median_ytm", "ytm_pct", is_finite("ytm_pct")),
    ):
        medians = exact_median(quotes.filter(is_valid), daily_key, column).select(
            *daily_key, col("median").alias(name)
        )
        series = series.join(medians, daily_key, "left")
    return series


def match_unidentified_bonds(
    holdings: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Propose a ticker for each name and maturity that appears without one.

    Among names with a ticker and the same maturity, the match is the one with the highest token Jaccard
    similarity, with ties broken by ascending ticker and name. It is null if no candidate reaches
    `min_similarity`. The search is exact, not approximate.
    """
    ticker = when(has_value("ticker"), col("ticker"))
    names = materialize(
        holdings.filter(col("name").isNotNull())
        .select(ticker.alias("ticker"), "name", "maturity")
        .distinct()
        .groupBy("name", parse_maturity_date().alias("maturity_date"))
        .agg(
            F.min("ticker").alias("ticker"),
            F.max(col("ticker").isNull()).alias("unidentified"),
        )
        .withColumn("words", words("name"))
    ).filter(col("maturity_date").isNotNull())

    # Deduplicate by token set so each is searched once. A set that already has a ticker needs no search.
    identified_label = when(col("ticker").isNotNull(), struct("ticker", "name"))
    token_sets = materialize(
        names.filter(size("words") > 0)
        .groupBy("maturity_date", "words")
        .agg(F.min(identified_label).alias("offer"))
        .withColumn("wording", monotonically_increasing_id())
    )
    matches = token_sets.join(
        _find_best_matches(token_sets, min_similarity), "wording", "left"
    ).select(
        "maturity_date",
        "words",
        coalesce("offer", "nearest").alias("match"),
        when(col("offer").isNotNull(), 1.0)
        .otherwise(col("similarity"))
        .alias("similarity"),
    )
    return (
        names.filter("unidentified")
        .join(matches, ["maturity_date", "words"], "left")
        .select(
            "name",
            "maturity_date",
            col("match.ticker").alias("matched_ticker"),
            col("match.name").alias("matched_name"),
            "similarity",
        )
    )


def _find_best_matches(token_sets: DataFrame, threshold: float) -> DataFrame:
    """For each token set without a ticker, find the `nearest` match whose similarity reaches `threshold`.

    Uses prefix filtering: with each set's tokens ordered rarest first, the first token two sets share gives an
    upper bound on their overlap. Only rare tokens are therefore used as join keys, so common ones such as LTD
    generate no candidate pairs.
    """
    tokens = token_sets.select(
        "wording",
        "maturity_date",
        col("offer").isNotNull().alias("offered"),
        size("words").alias("size"),
        explode("words").alias("word"),
    )
    token_counts = tokens.groupBy(*_TOKEN_KEY).agg(count("*").alias("uses"))
    by_frequency_desc = Window.partitionBy("wording").orderBy(desc("uses"), "word")
    prefix_tokens = materialize(
        tokens.join(token_counts, _TOKEN_KEY)
        .withColumn("words_left", row_number().over(by_frequency_desc))
        .filter(col("words_left") >= threshold * col("size") - _EPSILON)
    )
    query_tokens = with_suffix(prefix_tokens.filter(~col("offered")), "a", _TOKEN_KEY)
    reference_tokens = with_suffix(prefix_tokens.filter("offered"), "b", _TOKEN_KEY)
    max_overlap = least("words_left_a", "words_left_b")
    candidates = (
        tiled_join(query_tokens, reference_tokens, _TOKEN_KEY, "wording_a", "wording_b")
        .filter(
            max_overlap
            >= threshold * (col("size_a") + col("size_b") - max_overlap) - _EPSILON
        )
        .select("wording_a", "wording_b")
        .distinct()
    )

    similarity = size(array_intersect("words_a", "words_b")) / size(
        array_union("words_a", "words_b")
    )
    best_match = F.min(struct((-similarity).alias("distance"), "offer_b"))
    return (
        candidates.join(with_suffix(token_sets, "b"), "wording_b")
        .join(with_suffix(token_sets, "a"), "wording_a")
        .groupBy(col("wording_a").alias("wording"))
        .agg(
            best_match["offer_b"].alias("nearest"),
            (-best_match["distance"]).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )
