"""Bond search over the holdings history.

A search has up to three filters, each disabled by null or the empty string. Ticker and fund must match
exactly. The name filter is a substring match, case-insensitive for ASCII letters only, in which `%` matches
any sequence of characters and `_` matches a single character.
"""

import operator
import re
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtrail.functions.text import contains_fragment, lower_ascii
from fundtrail.scaling.joins import join_null_safe, tiled_join
from fundtrail.scaling.lineage import materialize

_HISTORY_COLUMNS = [
    "date_of_pull",
    "etf_code",
    "name",
    "ticker",
    "location",
    "weight_pct",
    "ytm_pct",
    "price",
    "market_value",
]
_FILTERS = ["ticker", "name", "etf_code"]
_WILDCARD = "[%_]"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MAX_INLINE_LOOKUPS = 128
_NGRAM_SIZE = 3


def bond_history(
    holdings: DataFrame,
    ticker: str | None = None,
    name: str | None = None,
    etf_code: str | None = None,
) -> DataFrame:
    """Return the holdings that match all given filters across all dates, ordered by date and fund."""
    matches = holdings.filter(
        _build_search_predicate(ticker, name, etf_code, lower_ascii(col("name")))
    )
    return matches.orderBy("date_of_pull", "etf_code", "id").select(*_HISTORY_COLUMNS)


def run_lookups(
    holdings: DataFrame, lookups: DataFrame, max_inline: int = _MAX_INLINE_LOOKUPS
) -> DataFrame:
    """Return one row for each pair of saved lookup and matching holdings row.

    Up to `max_inline` lookups are inlined as predicates in a single scan, which avoids a shuffle. Larger
    batches are matched with joins.
    """
    lookup_rows = lookups.limit(max_inline + 1).collect()
    matches = (
        _match_by_scan(holdings, lookup_rows)
        if len(lookup_rows) <= max_inline
        else _match_by_join(holdings, lookups)
    )
    return matches.select("lookup_id", "id", *_HISTORY_COLUMNS)


def _build_search_predicate(
    ticker: str | None, name: str | None, etf_code: str | None, folded_name: Column
) -> Column:
    predicates = [
        col(column) == value
        for column, value in (("ticker", ticker), ("etf_code", etf_code))
        if value
    ]
    if name:
        # Cheap substring checks on the literal parts let most names skip the pattern match.
        literal_parts = re.split(_WILDCARD, name.translate(_LOWER_ASCII))
        predicates += [folded_name.contains(part) for part in literal_parts if part]
        if len(literal_parts) > 1:
            predicates.append(contains_fragment(folded_name, lit(name)))
    return reduce(operator.and_, predicates) if predicates else lit(True)


def _match_by_scan(holdings: DataFrame, lookups: Sequence[Row]) -> DataFrame:
    folded_name = col("folded_name")
    matched_ids = [
        when(
            _build_search_predicate(row.ticker, row.name, row.etf_code, folded_name),
            row.lookup_id,
        )
        for row in lookups
    ]
    return (
        holdings.withColumn("folded_name", lower_ascii(col("name")))
        .withColumn("lookup_id", explode(array(*matched_ids).cast("array<bigint>")))
        .filter(col("lookup_id").isNotNull())
    )


def _match_by_join(holdings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Match lookups to holdings by joining distinct (ticker, name, fund) values on a blocking key.

    The blocking key (`anchor`) is the lookup's ticker, falling back to its fund and then to an n-gram of its
    name pattern. The n-gram only generates candidates; the full pattern is then checked against the full name.
    """
    lookup_filters = {column: col(f"wanted_{column}") for column in _FILTERS}
    literal_parts = split(
        lower_ascii(coalesce(lookup_filters["name"], lit(""))), _WILDCARD
    )
    longest_part = array_max(
        transform(literal_parts, lambda part: struct(length(part), part.alias("run")))
    )
    lookup_blocking_key = coalesce(
        _build_blocking_key("ticker", lookup_filters["ticker"]),
        _build_blocking_key("fund", lookup_filters["etf_code"]),
        _build_blocking_key("text", longest_part["run"].substr(1, _NGRAM_SIZE)),
    )
    keyed_lookups = lookups.select(
        "lookup_id",
        *(nullif(column, lit("")).alias(f"wanted_{column}") for column in _FILTERS),
    ).withColumn("anchor", lookup_blocking_key)

    folded_name = col("folded_name")
    ngrams = [
        regexp_extract_all(
            coalesce(folded_name, lit("")), lit(f"(?s)(?=(.{{{size}}}))"), 1
        )
        for size in range(_NGRAM_SIZE + 1)
    ]
    holding_blocking_keys = concat(
        array(
            _build_blocking_key("ticker", col("ticker")),
            _build_blocking_key("fund", col("etf_code")),
        ),
        transform(
            array_distinct(concat(*ngrams)),
            lambda ngram: _build_blocking_key("text", ngram),
        ),
    )
    candidates = (
        materialize(holdings.select(*_FILTERS).distinct())
        .withColumns(
            {"folded_name": lower_ascii(col("name")), "label": xxhash64(*_FILTERS)}
        )
        .withColumn("anchor", explode(holding_blocking_keys))
        .join(keyed_lookups.select("anchor").distinct(), "anchor")
    )
    is_match = (
        (
            lookup_filters["ticker"].isNull()
            | (lookup_filters["ticker"] == col("ticker"))
        )
        & (
            lookup_filters["etf_code"].isNull()
            | (lookup_filters["etf_code"] == col("etf_code"))
        )
        & (
            lookup_filters["name"].isNull()
            | contains_fragment(folded_name, lookup_filters["name"])
        )
    )
    matches = tiled_join(
        candidates, keyed_lookups, ["anchor"], "label", "lookup_id"
    ).filter(is_match)
    return join_null_safe(holdings, matches.select("lookup_id", *_FILTERS), _FILTERS)


def _build_blocking_key(key_type: str, value: Column) -> Column:
    return concat(lit(f"{key_type}:"), value)
