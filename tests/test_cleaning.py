"""Tests for parsing, cleaning and validating provider files. All files and their defects are synthetic."""

import pytest

from fundtrail.operators import cleaning, feed_quality
from fundtrail.operators.cleaning import LOSSLESS, CleaningRules
from fundtrail.plans import feed
from fundtrail.schema import RAW_RECORDS
from fundtrail.sources import provider_files
from fundtrail.sources.landing import read_landing
from tests.awkward_tables import write_tables
from tests.building import (
    SEP_1,
    make_files,
    make_df,
    funds,
    holdings,
    write_landing_file,
    make_file_body,
)
from tests.comparing import assert_rows_equal

PROVIDER_FILE = """Example Bond Fund
Holdings as of,"Aug 29, 2025"

Ticker,Name,Sector,Asset Class,Market Value,Weight (%),Notional Value,Shares,Price,Location,YTM (%),Maturity
007,NORLAND 2030,Sovereign,Fixed Income,900.5,2.5,900.5,10,90.05,Norland,6.0,"Jan 15, 2030"
SU1,"SUDIA, REP OF",Sovereign,Fixed Income,"1,250.00",1.5,"1,250.00","1,000",125,Sudia,7.0,"Mar 01, 2035"
ZR1,ZERO WEIGHT,Sovereign,Fixed Income,1,-0.00,1,1,100,Sudia,5.0,"Jun 01, 2031"
-,USD CASH,Cash,Cash,-50,-0.25,-50,-50,100,-,-,-
NA,NO WEIGHT,Agency,Fixed Income,10,-,10,1,10,Ostia,4.0,"Jun 01, 2032"
OS5,FIVE FIELDS,Agency,,,0.5,,,,Ostia
OS4,FOUR FIELDS,Agency,Fixed Income,,0.5,,,,,,
"Footer text, quoted,
over two lines."
"""
CLEANED_ROWS = [
    (
        1,
        "007",
        "NORLAND 2030",
        "Norland",
        "Sovereign",
        "Jan 15, 2030",
        2.5,
        6.0,
        900.5,
        900.5,
        10.0,
        90.05,
    ),
    (
        2,
        "SU1",
        "SUDIA, REP OF",
        "Sudia",
        "Sovereign",
        "Mar 01, 2035",
        1.5,
        7.0,
        None,
        None,
        None,
        125.0,
    ),
    (4, "-", "USD CASH", "-", "Cash", "-", -0.25, None, -50.0, -50.0, -50.0, 100.0),
    (
        5,
        None,
        "NO WEIGHT",
        "Ostia",
        "Agency",
        "Jun 01, 2032",
        None,
        4.0,
        10.0,
        10.0,
        1.0,
        10.0,
    ),
    (
        6,
        "OS5",
        "FIVE FIELDS",
        "Ostia",
        "Agency",
        None,
        0.5,
        None,
        None,
        None,
        None,
        None,
    ),
]


def make_single_fund_files_df(spark, *bodies):
    return make_files(spark, [("AAA", SEP_1, body) for body in bodies])


def test_cleaning_is_independent_of_line_endings(spark):
    windows_body = "\N{BYTE ORDER MARK}" + PROVIDER_FILE.replace("\n", "\r\n")
    bodies = [PROVIDER_FILE, windows_body, PROVIDER_FILE.replace("\n", "\r")]
    cleaned_df = cleaning.clean_files(
        make_single_fund_files_df(spark, *bodies), funds(spark, AAA=2)
    )
    assert_rows_equal(
        cleaned_df, [(n, "AAA", SEP_1, *row) for n in (1, 2, 3) for row in CLEANED_ROWS]
    )


def test_lossless_rules_parse_amounts_with_thousands_separators(spark):
    cleaned_df = cleaning.clean_files(
        make_single_fund_files_df(spark, PROVIDER_FILE), funds(spark, AAA=2), LOSSLESS
    )
    assert_rows_equal(
        cleaned_df.filter("ticker = 'SU1'").select("market_value", "shares"),
        [(1250.0, 1000.0)],
    )


def test_row_cap_counts_sparse_records_but_not_zero_weights(spark):
    header = "Name,Weight (%),Sector,Location,Price,Shares\n"
    body = header + "Zero,0,S,L,1,1\n" * 5 + "Sparse\n" * 2 + "Good,1,S,L,1,1\n" * 1005
    files_df = make_single_fund_files_df(spark, body)
    registry = funds(spark, AAA=0)
    capped_df = cleaning.clean_files(
        files_df, registry, CleaningRules(cleaning.DEFAULT_ROW_CAP)
    )
    assert_rows_equal(capped_df.select("source_row"), [(n,) for n in range(8, 1006)])
    assert cleaning.clean_files(files_df, registry).count() == 1005


def test_sparsity_threshold_depends_on_file_columns(spark):
    header = "Name,Location,Sector,Maturity,Weight (%),YTM (%),Market Value,Notional Value,Shares,Price"
    records = "\nFour,L,S,M\nThree,L,S\n"
    files_df = make_single_fund_files_df(
        spark, header + records, header + ",Ticker" + records
    )
    assert_rows_equal(
        cleaning.clean_files(files_df, funds(spark, AAA=0)).select("file_id", "name"),
        [(1, "Four")],
    )


def test_malformed_files_are_skipped_without_affecting_valid_files(spark):
    files_df = make_single_fund_files_df(
        spark, "Name,Name\nfirst,second", "", 'Name\n"open', "Name\nok\none,two", None
    )
    registry = funds(spark, AAA=0)
    records = provider_files.scan_files(files_df.union(files_df), registry)
    assert_rows_equal(
        records.select("file_id", "source_row", "raw_name", "raw_ticker"),
        [(1, 1, "first", None)],
    )
    assert_rows_equal(
        provider_files.malformed_files(files_df, registry).select("file_id"),
        [(2,), (3,), (4,)],
    )


def test_landing_directory_is_read_as_files_table(spark, tmp_path):
    write_landing_file(tmp_path, "007", SEP_1, PROVIDER_FILE)
    write_landing_file(tmp_path, "AAA", "someday", make_file_body("T1"))
    write_landing_file(tmp_path, "AAA", SEP_1, make_file_body("Tô").encode("latin-1"))
    files_df = read_landing(spark, str(tmp_path))
    registry = funds(spark, **{"007": 2, "AAA": 0})
    row_counts = (
        cleaning.clean_files(files_df, registry)
        .groupBy("etf_code", "date_of_pull")
        .count()
    )
    assert_rows_equal(row_counts, [("007", SEP_1, 5), ("AAA", None, 1)])
    assert_rows_equal(
        provider_files.malformed_files(files_df, registry).drop("file_id"),
        [("AAA", SEP_1, "not_utf8", None)],
    )


def test_clean_frame_cleans_rows_and_adds_fund_code_and_pull_date(spark):
    schema = "source_row int, Name string, `Weight (%)` string, Shares double, Currency string"
    rows = [
        (1, "Kept", "1.5", 10.0, "USD"),
        (2, "Zero", "0", 1.0, "USD"),
        (3, "NA", "", None, ""),
    ]
    raw_df = make_df(spark, schema, rows)
    cleaned_df = cleaning.clean_frame(raw_df, "AAA", "2025-09-01")
    assert_rows_equal(
        cleaned_df,
        [
            (
                "AAA",
                SEP_1,
                1,
                None,
                "Kept",
                None,
                None,
                None,
                1.5,
                None,
                None,
                None,
                10.0,
                None,
            )
        ],
    )
    with pytest.raises(ValueError, match="Weight"):
        cleaning.clean_frame(raw_df.drop("Weight (%)"), "AAA")


def make_archive_row(source_row, weight, fill_value="1"):
    return ("AAA", SEP_1, source_row, *[fill_value] * 5, weight, *[fill_value] * 5)


ARCHIVE_ROWS = [
    make_archive_row(9, "2.5"),
    make_archive_row(1, None),
    make_archive_row(2, "0"),
    make_archive_row(3, "1", "N/A"),
    make_archive_row(7, "-"),
]


@pytest.mark.parametrize(
    ("max_rows", "last_three"),
    [
        (0, ["over_cap"] * 3),
        (2, ["sparse", None, "over_cap"]),
        (5000, ["sparse", None, None]),
    ],
)
def test_audit_drop_reasons_match_cleaning_rules(spark, max_rows, last_three):
    archive = make_df(spark, RAW_RECORDS, ARCHIVE_ROWS)
    rules = CleaningRules(max_rows)
    audit_rows = (
        feed_quality.with_drop_reason(archive, rules).orderBy("source_row").collect()
    )
    assert [row.reason for row in audit_rows] == [
        "no_weight_column",
        "zero_weight",
        *last_three,
    ]
    cleaned_df = cleaning.clean_records(
        cleaning.records_from_archive(archive), rules
    ).select("source_row")
    assert_rows_equal(
        cleaned_df, [(row.source_row,) for row in audit_rows if row.reason is None]
    )


def test_dropped_records_are_quarantined_unchanged(spark, tmp_path):
    feed.cleaning_audit(
        spark,
        write_tables(tmp_path, {"raw_records": ARCHIVE_ROWS}),
        output=f"{tmp_path}/out",
    )
    reasons = ["no_weight_column", "zero_weight", "sparse"]
    expected = [(*record, reason) for record, reason in zip(ARCHIVE_ROWS[1:], reasons)]
    assert_rows_equal(
        feed_quality.quarantine_table(spark, f"{tmp_path}/out").read(), expected
    )


def test_header_detection_counts_records_and_matches_whole_fields(spark):
    bodies = [
        PROVIDER_FILE,
        '"Weight (%), explained"\n"Weight" (%)',
        "no header",
        'Weight (%)\n"open',
    ]
    headers_df = feed_quality.locate_header_rows(
        make_single_fund_files_df(spark, *bodies), funds(spark, AAA=2)
    )
    expected = [(1, 2, True), (2, 1, False), (3, None, False), (4, None, False)]
    assert_rows_equal(headers_df.select("file_id", "found_row", "agrees"), expected)


def test_header_fix_is_proposed_only_when_latest_files_agree(spark):
    normal = make_file_body("T1")
    shifted = "Notice\n" + make_file_body("T1")
    bodies_by_fund = {
        "MOVED": [normal, shifted, "error page", shifted],
        "ONCE": [normal, normal, shifted],
    }
    files_df = make_files(
        spark,
        [
            (code, SEP_1, body)
            for code, bodies in bodies_by_fund.items()
            for body in bodies
        ],
    )
    fixes_df = feed_quality.propose_header_fixes(
        files_df, funds(spark, MOVED=0, ONCE=0)
    )
    assert_rows_equal(
        fixes_df.select("etf_code", "header_row", "old_header_row"), [("MOVED", 1, 0)]
    )


def test_header_drift_skips_malformed_files_and_detects_reordered_columns(spark):
    files_df = make_single_fund_files_df(
        spark, "A,B", "A,B\n1,2", "X\n1,2", "B,A", "B,,C"
    )
    expected = [(4, "AAA", 2, [], []), (5, "AAA", 4, ["", "C"], ["A"])]
    assert_rows_equal(
        feed_quality.header_drift(files_df, funds(spark, AAA=0)), expected
    )


def test_reconciliation_compares_restated_and_stored_rows_as_multisets(spark):
    stored_df = holdings(
        spark, "ticker name weight_pct", [("A", "Bond A", 1.5), ("B", "Bond B", 2.0)]
    )
    files_df = make_single_fund_files_df(spark, make_file_body("A", "A", "B"))
    assert_rows_equal(
        feed_quality.reconcile_files(files_df, funds(spark, AAA=0), stored_df),
        [(1, "AAA", SEP_1, 1, 2, 1)],
    )
