"""Tests for common holdings queries, using a dataset small enough to verify by hand."""

from random import Random

import pytest

from fundtrail.operators import (
    comparison,
    coverage,
    exposure,
    requests,
    search,
    snapshots,
)
from fundtrail.schema import BOND_LOOKUPS, COMPARE_REQUESTS, HOLDINGS, HOLDINGS_REQUESTS
from tests.awkward_tables import generate_edge_case_tables
from tests.building import OCT_1, SEP_1, day, make_df, holdings
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def history(spark):
    return holdings(
        spark,
        "etf_code date_of_pull ticker name location weight_pct ytm_pct",
        [
            ("AAA", SEP_1, "NO1", "NORLAND 2030", "Norland", 2.5, 6.0),
            ("AAA", SEP_1, "NO2", "NORLAND 2040", "Norland", 1.0, None),
            ("AAA", SEP_1, "SU1", "SUDIA 2035", "Sudia", 1.5, 7.0),
            ("AAA", SEP_1, None, "OSTIA", "Ostia", 0.5, 5.0),
            ("AAA", SEP_1, None, "OSTIA", "Ostia", 0.25, 5.5),
            ("AAA", SEP_1, "WE1", "WESTRIA 2031", "Westria", None, 4.0),
            ("AAA", OCT_1, "NO1", "NORLAND 2030", "Norland", 3.5, 5.5),
            ("AAA", OCT_1, "NO2", "NORLAND 2040", "Norland", 1.0, 6.5),
            ("AAA", OCT_1, "CO1", "CÔTE D'OR", "Côte d'Or", 2.0, 8.0),
            ("AAA", OCT_1, None, "OSTIA", "Ostia", 0.5, 5.25),
            ("AAA", OCT_1, None, "OSTIA", "Ostia", 0.125, 5.75),
            ("AAA", OCT_1, "WE1", "WESTRIA 2031", "Westria", 0.75, 4.25),
            ("BBB", SEP_1, "NO3", "Norland Notes", "Norland", 4.0, 9.0),
        ],
    )


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_latest_holdings_uses_latest_date_per_fund_and_sorts_by_weight_desc(history):
    latest_df = snapshots.latest_holdings(history)
    assert latest_df.columns == HOLDINGS.names
    assert collect_column(latest_df, "weight_pct") == [
        3.5,
        2.0,
        1.0,
        0.75,
        0.5,
        0.125,
        4.0,
    ]
    assert collect_column(
        snapshots.latest_holdings(history, "BBB"), "date_of_pull"
    ) == [SEP_1]
    assert snapshots.latest_holdings(history, "x' OR '1'='1").isEmpty()


def test_holdings_on_date_sorts_null_weights_last_and_requires_exact_date(history):
    weights = collect_column(
        snapshots.holdings_on_date(history, "2025-09-01", "AAA"), "weight_pct"
    )
    assert weights == [2.5, 1.5, 1.0, 0.5, 0.25, None]
    assert snapshots.holdings_on_date(history, "2025-09-15").isEmpty()


@pytest.mark.parametrize(
    ("top_n", "date_of_pull", "weights"),
    [
        (2, None, [3.5, 2.0]),
        (1, SEP_1, [2.5]),
        (0, None, []),
        (-3, None, [3.5, 2.0, 1.0]),
        (-9, None, []),
    ],
)
def test_top_holdings(history, top_n, date_of_pull, weights):
    top_df = snapshots.top_holdings(history, top_n, "AAA", date_of_pull)
    assert collect_tuples(top_df.select("place", "weight_pct")) == list(
        enumerate(weights, 1)
    )


@pytest.mark.parametrize(
    ("filters", "rows"),
    [
        ({"name": "norland"}, 5),
        ({"name": "NORLAND 20_0"}, 4),
        ({"name": "n%notes"}, 1),
        ({"name": "d'or"}, 1),
        ({"name": "côte"}, 0),
        ({"name": "cÔte"}, 1),
        ({"name": "\\"}, 0),
        ({"name": "norland", "etf_code": "BBB"}, 1),
        ({"ticker": "NO1"}, 2),
        ({"ticker": "no1"}, 0),
        ({"ticker": "", "name": "", "etf_code": ""}, 13),
    ],
)
def test_bond_history(history, filters, rows):
    matches = collect_tuples(
        search.bond_history(history, **filters).select("date_of_pull", "etf_code")
    )
    assert len(matches) == rows and matches == sorted(matches)


def test_lookup_results_match_above_and_below_inline_limit(spark, tiny_limits):
    tables = generate_edge_case_tables(seed=2)
    df = make_df(spark, HOLDINGS, tables["holdings"][::7])
    lookups_df = make_df(spark, BOND_LOOKUPS, tables["bond_lookups"])
    assert_rows_equal(
        search.run_lookups(df, lookups_df, max_inline=3),
        search.run_lookups(df, lookups_df),
    )


def test_country_exposure_uses_exact_location_and_unweighted_yield_per_date(history):
    def collect_exposure(location):
        return collect_tuples(
            exposure.country_exposure(history, "AAA", location).drop(
                "etf_code", "location"
            )
        )

    assert collect_exposure("Norland") == [(SEP_1, 3.5, 2, 6.0), (OCT_1, 4.5, 2, 6.0)]
    assert collect_exposure("Westria") == [
        (SEP_1, None, 1, 4.0),
        (OCT_1, 0.75, 1, 4.25),
    ]
    assert collect_exposure("NORLAND") == []


def test_snapshot_diff_joins_null_tickers_many_to_many_and_sorts_by_largest_change(
    history,
):
    assert collect_tuples(
        comparison.snapshot_diff(history, SEP_1, OCT_1, "AAA").drop("etf_code")
    ) == [
        ("CÔTE D'OR", "CO1", "Côte d'Or", None, 2.0, 2.0, None, 8.0, None),
        ("SUDIA 2035", "SU1", None, 1.5, None, -1.5, 7.0, None, None),
        ("NORLAND 2030", "NO1", "Norland", 2.5, 3.5, 1.0, 6.0, 5.5, -0.5),
        ("WESTRIA 2031", "WE1", "Westria", None, 0.75, 0.75, 4.0, 4.25, 0.25),
        ("OSTIA", None, "Ostia", 0.5, 0.125, -0.375, 5.0, 5.75, 0.75),
        ("OSTIA", None, "Ostia", 0.25, 0.5, 0.25, 5.5, 5.25, -0.25),
        ("OSTIA", None, "Ostia", 0.25, 0.125, -0.125, 5.5, 5.75, 0.25),
        ("NORLAND 2040", "NO2", "Norland", 1.0, 1.0, 0.0, None, 6.5, None),
        ("OSTIA", None, "Ostia", 0.5, 0.5, 0.0, 5.0, 5.25, 0.25),
    ]


def test_change_counts_are_weight_based_and_not_mutually_exclusive(spark, history):
    assert_rows_equal(
        comparison.snapshot_diff_summary(history, SEP_1, OCT_1),
        [("AAA", 2, 1, 7), ("BBB", 0, 1, 1)],
    )
    request_rows = [
        (1, "AAA", SEP_1, OCT_1),
        (2, "AAA", OCT_1, SEP_1),
        (3, "AAA", SEP_1, SEP_1),
        (4, "ZZZ", SEP_1, OCT_1),
    ]
    assert_rows_equal(
        requests.compare_requested_snapshots(
            history, make_df(spark, COMPARE_REQUESTS, request_rows)
        ),
        [(1, 9, 2, 1, 7), (2, 9, 1, 2, 7), (3, 8, 1, 1, 2), (4, 0, 0, 0, 0)],
    )


def test_diff_summary_and_top_changes_avoid_join_explosion_on_duplicate_names(spark):
    num_duplicates = 60_000
    duplicates_df = spark.range(2 * num_duplicates).selectExpr(
        "id",
        "'AAA' AS etf_code",
        f"if(id < {num_duplicates}, DATE '{SEP_1}', DATE '{OCT_1}') AS date_of_pull",
        "string(NULL) AS ticker",
        "'USD CASH' AS name",
        "'-' AS location",
        f"double(1 + id % {num_duplicates}) AS weight_pct",
        "double(NULL) AS ytm_pct",
    )
    assert_rows_equal(
        comparison.snapshot_diff_summary(duplicates_df, SEP_1, OCT_1),
        [("AAA", 0, 0, num_duplicates**2 - num_duplicates)],
    )
    top_df = comparison.top_weight_changes(duplicates_df, SEP_1, OCT_1, top_n=3).select(
        "place", "weight_change"
    )
    assert_rows_equal(
        top_df,
        [
            (1, num_duplicates - 1.0),
            (2, 1.0 - num_duplicates),
            (3, num_duplicates - 2.0),
        ],
    )


def test_top_changes_are_exact_with_floating_point_ties(spark, tiny_limits):
    rng = Random(3)
    old = [rng.uniform(0, 9) for _ in range(60)]
    new = [-3e16, 1.0, 2.0]
    holdings_df = holdings(
        spark,
        "date_of_pull weight_pct",
        [*((SEP_1, w) for w in old), *((OCT_1, w) for w in new)],
    )
    expected = sorted((-abs(n - o), o, n) for o in old for n in new)[:4]
    top_df = comparison.top_weight_changes(holdings_df, SEP_1, OCT_1, top_n=4)
    assert_rows_equal(
        top_df.select("weight_pct_old", "weight_pct_new"),
        [pair[1:] for pair in expected],
    )


def test_as_of_uses_latest_snapshot_on_or_before_requested_date(spark, history):
    as_of_dates = [day(-1), SEP_1, day(29), None]
    requests_df = make_df(
        spark,
        HOLDINGS_REQUESTS,
        [(n, "AAA", as_of, None) for n, as_of in enumerate(as_of_dates)],
    )
    assert_rows_equal(
        requests.get_holdings_as_of(history, requests_df).drop("total_market_value"),
        [(0, None, None, 0), (1, SEP_1, 0, 6), (2, SEP_1, 29, 6), (3, OCT_1, None, 6)],
    )


def test_dates_and_statistics(history):
    assert collect_tuples(coverage.available_dates(history, "AAA")) == [
        (OCT_1, 6),
        (SEP_1, 6),
    ]
    assert collect_tuples(coverage.available_dates(history, "")) == [
        (OCT_1, "AAA", 6),
        (SEP_1, "AAA", 6),
        (SEP_1, "BBB", 1),
    ]
    assert_rows_equal(coverage.table_stats(history), [(13, SEP_1, OCT_1)])
    assert_rows_equal(coverage.table_stats(history.limit(0)), [(0, None, None)])
    assert_rows_equal(
        coverage.fund_stats(history),
        [("AAA", 12, 2, SEP_1, OCT_1), ("BBB", 1, 1, SEP_1, SEP_1)],
    )
    assert_rows_equal(coverage.missing_pull_dates(history), [("AAA", SEP_1, OCT_1, 21)])
