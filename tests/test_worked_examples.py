"""End-to-end job tests on small inputs, with hand-computed results covering nulls, ties and duplicates."""

import math

import pytest

from fundtrail.plans.catalog import get_all_jobs
from tests.awkward_tables import write_tables
from tests.building import SEP_1, day, make_holdings_rows, hour, make_file_body
from tests.comparing import assert_rows_equal

REGISTRY = [("AAA", "Fund A", "a", 0), ("NEW", None, "n", 0)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, options=None, **tables: get_all_jobs()[job](
        spark, write_tables(tmp_path, tables), **options or {}
    )


def test_skip_loaded_counts_distinct_files_for_unloaded_dated_snapshots(run):
    files = [
        (1, "AAA", day(0), hour(1), "x"),
        (2, "AAA", day(1), hour(5), None),
        (3, "AAA", day(1), hour(2), ""),
    ]
    files += [
        files[1],
        (4, "aaa", day(0), hour(3), "x"),
        (5, "AAA", None, hour(4), "x"),
    ]
    result = run(
        "skip_loaded",
        holdings_files=files,
        funds=REGISTRY,
        holdings=make_holdings_rows("ticker", [(None,)]),
    )
    assert_rows_equal(
        result, [("AAA", day(1), 2, hour(2), True), ("aaa", day(0), 1, hour(3), False)]
    )


def test_fund_registry_lists_only_registered_funds_and_deduplicates_files(run):
    files = [
        (1, "AAA", None, hour(7), None),
        (2, "AAA", day(0), hour(1), "x"),
        (3, "ZZZ", day(0), hour(9), "x"),
    ]
    result = run("fund_registry", holdings_files=files * 2, funds=REGISTRY)
    assert_rows_equal(result, [(*REGISTRY[0], 2, hour(7)), (*REGISTRY[1], 0, None)])


def test_top_holdings_requests_break_ties_by_name_and_never_fall_back_to_another_date(
    run,
):
    latest_rows = [("b", 2.0), (None, 2.0), ("a", None), ("B", 2.0), ("B", 2.0)]
    history = make_holdings_rows(
        "date_of_pull name weight_pct",
        [(day(0), "Old", 9.0), *((day(2), *row) for row in latest_rows)],
    )
    requests = [
        (1, "AAA", None, None),
        (2, "AAA", day(2), -3),
        (3, "AAA", day(0), 5),
        (4, "AAA", day(0), 5),
    ]
    requests += [(5, "AAA", day(1), 5), (6, "AAA", None, 0), (7, "ZZZ", None, 1)]
    result = run("top_holdings_requests", holdings=history, holdings_requests=requests)
    expected = [
        (1, rank, name) for rank, name in enumerate(["B", "B", "b", None, "a"], 1)
    ]
    expected += [(2, 1, "B"), (2, 2, "B"), (3, 1, "Old"), (4, 1, "Old")]
    assert_rows_equal(result.select("request_id", "place", "name"), expected)


def test_bond_history_by_ticker_alone_applies_no_other_filter(run):
    history = make_holdings_rows(
        "etf_code ticker name",
        [("AAA", "T", "One"), ("BBB", "T", "Two"), ("AAA", "U", "One")],
    )
    result = run("bond_history", {"ticker": "T"}, holdings=history)
    assert_rows_equal(
        result.select("etf_code", "name"), [("AAA", "One"), ("BBB", "Two")]
    )


def test_exposure_rollup_distinguishes_null_groups_from_subtotals(run):
    rows = [
        ("A", " côte", "Gov", 1.004),
        ("B", "CÔTE", None, 2.0),
        ("B", None, None, None),
    ]
    result = run(
        "exposure_rollup",
        holdings=make_holdings_rows("etf_code location sector market_value", rows),
    )
    expected = [
        ("country_sector", "CÔTE", "Gov", 1, 1, 1.0),
        ("country_sector", "CÔTE", None, 1, 1, 2.0),
        ("country_sector", None, None, 1, 1, None),
        ("country", "CÔTE", None, 2, 2, 3.0),
        ("country", None, None, 1, 1, None),
        ("sector", None, "Gov", 1, 1, 1.0),
        ("sector", None, None, 2, 1, 2.0),
        ("total", None, None, 3, 2, 3.0),
    ]
    assert_rows_equal(result.drop("date_of_pull"), expected)


def test_maturity_ladder_assigns_unparseable_dates_to_null_bucket(run):
    rows = [
        ("Jan 05, 2030", 0.1, 4.0),
        ("2030-12-31", 0.2, None),
        ("1999-01-01", None, None),
    ]
    rows += [
        (text, 1.0, 3.0)
        for text in (
            "Feb 30, 2031",
            "jan 05, 2030",
            "Jan 5, 2030",
            " 2030-01-05",
            "-",
            None,
        )
    ]
    result = run(
        "maturity_ladder",
        holdings=make_holdings_rows("maturity weight_pct ytm_pct", rows),
    )
    expected = [(2030, 2, 0.3, 4.0), (1999, 1, None, None), (None, 6, 6.0, 3.0)]
    assert_rows_equal(result.drop("etf_code", "date_of_pull"), expected)


def test_bond_ownership_keeps_first_duplicate_and_breaks_ties_by_etf_code(run):
    rows = [
        ("b", "T", 5.0),
        ("C", "T", 5.0),
        ("A", "T", None),
        ("A", "T", 99.0),
        ("Z", "U", None),
        ("A", "-", 1.0),
    ]
    history = make_holdings_rows(
        "etf_code ticker market_value name", [(*row, "Bond") for row in rows]
    )
    expected = [("T", "Bond", SEP_1, 3, 10.0, "C"), ("U", "Bond", SEP_1, 1, None, "Z")]
    assert_rows_equal(run("bond_ownership", holdings=history), expected)


def test_price_yield_moves_compares_with_previous_valid_quote(run):
    quotes = [
        (100.0, 5.0),
        (0.0, 5.0),
        (90.0, math.inf),
        (110.0, 6.0),
        (110.0, 6.0),
        (99.0, 7.0),
    ]
    rows = [(day(n), "T", "Bond", *quote) for n, quote in enumerate(quotes)]
    result = run(
        "price_yield_moves",
        holdings=make_holdings_rows("date_of_pull ticker name price ytm_pct", rows),
    )
    expected = [(day(3), day(0), 10.0, 1.0, True), (day(4), day(3), 0.0, 0.0, False)]
    expected += [(day(5), day(4), -10.0, 1.0, False)]
    assert_rows_equal(result.drop("etf_code", "ticker", "name"), expected)


def test_linked_bond_history_excludes_price_outliers_from_median(run):
    rows = [
        ("A", day(0), "T", 99.0),
        ("B", day(0), "T", 101.0),
        ("C", day(0), "T", 10_000.0),
    ]
    rows += [("A", day(1), "U", 9900.0)]
    history = make_holdings_rows(
        "etf_code date_of_pull ticker price name", [(*row, "Bond") for row in rows]
    )
    result = run("linked_bond_history", holdings=history)
    expected = [("T", day(0), 100.0, 1), ("T", day(1), None, 1)]
    assert_rows_equal(
        result.select(
            "group_ticker", "date_of_pull", "median_price", "implausible_prices"
        ),
        expected,
    )


def test_snapshot_quality_treats_null_keys_as_equal_and_flags_row_limit(run):
    rows = [
        ("AAA", None, "Cash", 1.5, 2.0),
        ("AAA", None, "Cash", None, None),
        ("AAA", "-", "Cash", 2.0, None),
    ]
    rows += [
        (code, str(n), "Bond", None, 1.0)
        for code, size in (("AT", 1000), ("OVER", 1001))
        for n in range(size)
    ]
    result = run(
        "snapshot_quality",
        holdings=make_holdings_rows("etf_code ticker name weight_pct ytm_pct", rows),
    )
    expected = [
        ("AAA", 3, 3.5, 1, 2, 3, 2, 2, False),
        ("AT", 1000, None, 1000, 0, 1000, 0, 0, True),
        ("OVER", 1001, None, 1001, 0, 1001, 0, 0, False),
    ]
    assert_rows_equal(result.drop("date_of_pull"), expected)


def test_numeric_loss_report_assigns_one_parse_outcome_per_value(run):
    prices = [None, "", "N/A", " 2E1 ", "-inf", "5%", "5%", "1,250.00", "1,250.00", "-"]
    result = run(
        "numeric_loss_report",
        raw_records=[("AAA", SEP_1, n, *[None] * 10, p) for n, p in enumerate(prices)],
    )
    null_columns = ["weight_pct", "ytm_pct", "market_value", "notional_value", "shares"]
    assert_rows_equal(
        result,
        [
            ("AAA", "price", 1, 2, 2, 5, "1,250.00"),
            *(("AAA", c, 10, 0, 0, 0, None) for c in null_columns),
        ],
    )


def test_ingest_added_funds_lists_only_snapshots_made_loadable_by_edits(run):
    standard_body = make_file_body("T1")
    body_with_preamble = "Notice\n" + make_file_body("T1", "T2")
    deliveries = [
        ("AAA", day(0), standard_body),
        ("AAA", day(0), body_with_preamble),
        ("AAA", day(1), body_with_preamble),
        ("BBB", day(0), standard_body),
    ]
    files = [
        (n, code, date, hour(n), body)
        for n, (code, date, body) in enumerate(deliveries)
    ]
    edits = [(1, "AAA", None, "a", 1, hour(0)), (2, "BBB", None, "b", 0, hour(0))]
    result = run(
        "ingest_added_funds", funds=REGISTRY, fund_edits=edits, holdings_files=files
    )
    assert_rows_equal(
        result,
        [
            ("AAA", day(1), 2, "malformed_file", 2),
            ("BBB", day(0), 3, "unknown_fund", 1),
        ],
    )


def test_ingest_then_top_holdings_uses_latest_snapshot_regardless_of_load_order(run):
    history = make_holdings_rows(
        "etf_code date_of_pull name",
        [(code, day(1), "Stored") for code in ("AAA", "NEW", "GONE")],
    )
    files = [
        (1, "AAA", day(0), hour(1), make_file_body("LATE")),
        (2, "NEW", day(2), hour(2), make_file_body("T2", "T1")),
    ]
    result = run(
        "ingest_then_top_holdings",
        funds=REGISTRY,
        holdings=history,
        holdings_files=files,
    )
    expected = [
        ("AAA", 1, "Stored"),
        ("GONE", 1, "Stored"),
        ("NEW", 1, "Bond T1"),
        ("NEW", 2, "Bond T2"),
    ]
    assert_rows_equal(result.select("etf_code", "place", "name"), expected)


def test_store_overview_report_includes_empty_and_unregistered_funds(run):
    rows = [
        ("AAA", day(0), 50.0),
        *[("AAA", day(5), 1.0)] * 11,
        ("AAA", day(5), None),
        ("GONE", day(2), None),
    ]
    history = make_holdings_rows("etf_code date_of_pull weight_pct", rows)
    result = run("store_overview_report", funds=REGISTRY, holdings=history)
    expected = [
        ("AAA", True, "Fund A", 13, day(5), 0, 12, 10.0),
        ("GONE", False, None, 1, day(2), 3, 1, None),
        ("NEW", True, None, 0, None, None, 0, None),
    ]
    assert_rows_equal(result, expected)


def test_stream_landing_activity_counts_bytes_and_late_files_per_utc_hour(run):
    files = [
        (1, "A", day(0), hour(23), "\ufeffé"),
        (2, "A", None, hour(23.99), None),
        (3, "Z", day(0), hour(24), "ab"),
    ]
    result = run("stream_landing_activity", holdings_files=[*files, files[0]])
    assert_rows_equal(result, [(hour(23), 2, 1, 0, 5), (hour(24), 1, 0, 1, 2)])


def test_summarize_requested_runs_lists_codes_verbatim_in_request_order(run):
    runs = [
        (1, hour(2), ["zz", None, "NEW", "AAA", "zz", " x"]),
        (2, hour(3), None),
        (3, hour(4), []),
    ]
    files = [(1, "AAA", SEP_1, hour(1), make_file_body("T1"))]
    result = run(
        "summarize_requested_runs",
        funds=REGISTRY,
        run_requests=runs,
        holdings_files=files,
    )
    expected = [
        (1, "success", 1, "AAA"),
        (1, "skipped", 0, "None"),
        (1, "failed", 3, "zz, NEW,  x"),
    ]
    expected += [
        (2, "success", 0, "None"),
        (2, "skipped", 1, "AAA"),
        (2, "failed", 1, "NEW"),
    ]
    expected += [(3, status, 0, "None") for status in ("success", "skipped", "failed")]
    assert_rows_equal(result.drop("date_of_pull"), expected)


def test_ingest_summary_accepts_explicit_etf_codes(run):
    result = run(
        "ingest_summary",
        {"date_of_pull": "2025-09-01", "etf_codes": ["zz", "NEW"]},
        funds=REGISTRY,
    )
    assert_rows_equal(
        result,
        [("success", 0, "None"), ("skipped", 0, "None"), ("failed", 2, "zz, NEW")],
    )


def test_append_snapshots_does_not_truncate_large_snapshot(run):
    raw_records = [
        ("AAA", SEP_1, n, str(n), "Bond", *[None] * 3, "0.1", *[None] * 5)
        for n in range(1500)
    ]
    assert_rows_equal(
        run("append_snapshots", raw_records=raw_records),
        [("AAA", 1500, 1, SEP_1, SEP_1)],
    )
