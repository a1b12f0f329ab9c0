"""Tests for portfolio analytics, using histories small enough to verify by hand."""

import math
from collections import defaultdict
from datetime import timedelta

from fundtrail.models import regressions
from fundtrail.operators import (
    exposure,
    history_quality,
    identity,
    ownership,
    positions,
    prices,
)
from fundtrail.schema import HOLDINGS
from tests.awkward_tables import generate_edge_case_tables
from tests.building import OCT_1, SEP_1, day, make_df, holdings
from tests.comparing import assert_rows_equal


def test_replaying_change_feed_reconstructs_every_snapshot(spark):
    history = make_df(
        spark, HOLDINGS, generate_edge_case_tables(seed=4)["holdings"]
    ).filter("etf_code = 'P1'")
    snapshots = defaultdict(lambda: defaultdict(float))
    for row in history.collect():
        snapshots[row.date_of_pull][row.ticker, row.name] += row.weight_pct or 0
    feed = positions.build_position_change_feed(history).collect()

    weights = dict(snapshots[min(snapshots)])
    for pull_date in sorted(snapshots):
        weights |= {
            (row.ticker, row.name): row.weight_new
            for row in feed
            if row.date_of_pull == pull_date
        }
        actual = [
            (*position, weight)
            for position, weight in weights.items()
            if weight is not None
        ]
        assert_rows_equal(
            actual,
            [(*position, weight) for position, weight in snapshots[pull_date].items()],
        )


def test_holding_period_ends_on_missing_position_but_not_on_missing_snapshot(spark):
    rows = [
        (day(0), "A", 4.0),
        (day(5), "A", 1.0),
        (day(5), "A", 1.0),
        (day(6), "B", None),
        (day(30), "A", 6.0),
    ]
    history = holdings(spark, "date_of_pull name weight_pct", rows)
    assert_rows_equal(
        positions.find_holding_periods(history).drop("etf_code", "ticker"),
        [
            ("A", day(0), day(5), 2, day(6)),
            ("B", day(6), day(6), 1, day(30)),
            ("A", day(30), day(30), 1, None),
        ],
    )
    assert_rows_equal(
        positions.compute_fund_turnover(history),
        [("AAA", SEP_1, 2, 2.0, 1, 1), ("AAA", OCT_1, 1, 3.0, 1, 1)],
    )


def test_top_position_changes_report_ranks_outside_top_n(spark):
    snapshots = {day(0): "ABCD", day(1): "DBC"}
    rows = [
        (pull_date, name, 9.0 - rank)
        for pull_date, names in snapshots.items()
        for rank, name in enumerate(names)
    ]
    changes = positions.find_top_position_changes(
        holdings(spark, "date_of_pull name weight_pct", rows), top_n=2
    )
    assert_rows_equal(
        changes.select("name", "place_old", "place_new"), [("A", 1, None), ("D", 4, 1)]
    )


def test_stale_snapshot_detection_compares_rows_as_multisets(spark):
    rows = [
        (day(n), name)
        for n, names in enumerate(["AAB", "BAA", "ABA", "ABB", "AAB"])
        for name in names
    ]
    stale_df = history_quality.stale_snapshots(
        holdings(spark, "date_of_pull name", rows)
    )
    assert_rows_equal(
        stale_df, [("AAA", day(1), day(0), 3), ("AAA", day(2), day(0), 3)]
    )


def test_country_reclassification_is_not_counted_as_a_trade(spark):
    rows = [
        (SEP_1, "MOVED", None, 3.0),
        (OCT_1, "MOVED", "North", 3.0),
        (OCT_1, "NEW", "North", 1.0),
    ]
    history = holdings(spark, "date_of_pull name location weight_pct", rows)
    assert_rows_equal(
        exposure.country_exposure_shift(history, SEP_1, OCT_1),
        [("AAA", "North", 0.0, 4.0, 4.0, 1.0, 0.0)],
    )


def test_daily_profile_weights_long_positions_only(spark):
    rows = [*[(2.0, 4.0)] * 15, *[(2.0, None)] * 5, (-9.0, 99.0), (None, 99.0)]
    profile = exposure.fund_daily_profile(holdings(spark, "weight_pct ytm_pct", rows))
    assert_rows_equal(profile, [("AAA", SEP_1, 40, 4, 0.5, 20)])


def test_value_attribution_and_price_index_use_only_bonds_in_consecutive_snapshots(
    spark,
):
    rows = [
        (day(0), "KEPT", "Bond", 1.0, 10.0, 100.0),
        (day(0), "BACK", "Bond", 1.0, 10.0, 100.0),
        (day(1), "KEPT", "Bond", 1.0, 12.0, 110.0),
        (day(1), "KEPT", "Bond", 1.0, 99.0, 120.0),
        (day(7), "KEPT", "Bond", 1.0, 12.0, 11000.0),
        (day(7), "BACK", "Bond", 1.0, 10.0, 150.0),
    ]
    history = holdings(spark, "date_of_pull ticker name weight_pct shares price", rows)
    assert_rows_equal(
        prices.attribute_value_changes(history),
        [
            ("AAA", day(1), day(0), 1, 100.0, 220.0),
            ("AAA", day(7), day(1), 1, 130680.0, 0.0),
        ],
    )
    assert_rows_equal(
        prices.compute_fund_price_index(history).drop("etf_code"),
        [(day(0), 0, 1.0, 100.0), (day(1), 1, 1.1, 110.0), (day(7), 0, 1.0, 110.0)],
    )


def test_volatility_uses_30_calendar_day_window_and_is_exactly_zero_for_constant_yields(
    spark,
):
    rows = [
        (day(n), "T", "Bond", ytm)
        for n, ytm in [(0, 2.1), (29, 0.1), (30, 0.1), (31, 0.1)]
    ]
    volatility_df = prices.rolling_yield_volatility(
        holdings(spark, "date_of_pull ticker name ytm_pct", rows)
    )
    stats = (
        volatility_df.orderBy("date_of_pull")
        .select("num_observations", "stddev_ytm")
        .collect()
    )
    assert_rows_equal(stats[:2], [(1, None), (2, math.sqrt(2))])
    assert stats[2:] == [(2, 0.0), (3, 0.0)]


def test_price_exactly_two_percent_from_median_is_not_an_outlier(spark):
    quotes = {"EVEN": [98.0, 99.0, 101.0, 102.5], "FEW": [1.0, 100.0, math.inf]}
    rows = [
        (f"F{n}", ticker, "Bond", price)
        for ticker, bond_prices in quotes.items()
        for n, price in enumerate(bond_prices)
    ]
    outliers = ownership.find_price_outliers(
        holdings(spark, "etf_code ticker name price", rows)
    )
    assert_rows_equal(
        outliers.select("ticker", "price", "median_price", "num_funds"),
        [("EVEN", 102.5, 100.0, 4)],
    )


def test_linked_bond_history_spans_name_and_ticker_changes(spark):
    bond_keys = [
        ("T2", "Old"),
        ("T2", "New"),
        ("T1", "New"),
        ("T3", "Other"),
        ("-", "New"),
    ]
    history = holdings(
        spark,
        "date_of_pull ticker name",
        [(day(n), *key) for n, key in enumerate(bond_keys)],
    )
    series = identity.linked_bond_history(history, "T2").select(
        "group_ticker", "date_of_pull"
    )
    assert_rows_equal(series, [("T1", day(n)) for n in range(3)])


def test_regression_recovers_known_duration(spark):
    rows = [
        (day(n), "T", "Bond", 4 + n / 10, 130 * math.exp(-0.07 * (4 + n / 10)))
        for n in range(10)
    ]
    sensitivity_df = regressions.price_yield_sensitivity(
        holdings(spark, "date_of_pull ticker name ytm_pct price", rows)
    )
    assert_rows_equal(sensitivity_df, [("T", "Bond", 10, 7.0, 1.0)])


def test_regression_recovers_known_yield_curve_and_credit_spread(spark):
    def make_bond_row(sector, days_to_maturity, weight=1.0, spread=0.0):
        ytm = 3 + 0.5 * math.log1p(days_to_maturity / 365.25) + spread
        return "north ", sector, str(SEP_1 + timedelta(days_to_maturity)), weight, ytm

    rows = [make_bond_row("Sovereign", days) for days in (0, 400, 2000, 9000)]
    rows += [
        make_bond_row("Energy", 700, 3.0, 1.0),
        make_bond_row("Utility", 5000, 1.0, 3.0),
        make_bond_row("-", 700, 1.0, 50.0),
    ]
    history = holdings(spark, "location sector maturity weight_pct ytm_pct", rows)
    assert_rows_equal(
        regressions.country_yield_curves(history),
        [("NORTH", SEP_1, 3, 3.0, 0.5, 3 + 0.5 * math.log(11))],
    )
    assert_rows_equal(
        regressions.fund_credit_spread(history), [("AAA", SEP_1, 2, 4.0, 150.0)]
    )
