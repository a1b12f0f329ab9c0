"""Tests for exact deduplication, using reference SQL and rows that differ only at a late refinement stage."""

from hashlib import sha256

from fundtrail.llm import jobs, statements
from fundtrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    assert_matches_statement,
    make_documents,
    with_clashing_columns,
)


def find_duplicate_groups(spark, rows, **options):
    return find_exact_duplicates(
        with_clashing_columns(make_documents(spark, rows)), **options
    ).drop("text_sha256")


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        jobs.exact_copies(spark, sample_dir), statements.EXACT_DUPLICATES, sample_dir
    )


def test_keeps_longest_text_and_breaks_ties_by_min_id(spark):
    rows = [(1, "ab"), (3, "a\t\x0bb"), (2, " ab\r"), (4, "a\u00a0b"), (5, "AB")]
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert_rows_equal(find_duplicate_groups(spark, rows), expected)


def test_distinguishes_long_texts_with_common_prefix(spark):
    prefix = "é word " * 200_000
    rows = [(1, prefix + "x"), (2, prefix + "y"), (3, prefix + " x")]
    assert_rows_equal(
        find_duplicate_groups(spark, rows),
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)],
    )


def test_handles_nulls_blanks_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "x"),
        (9, "x"),
        (7, "twice"),
        (7, "twice"),
    ]
    expected = [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (None, 9, 2, False),
        (9, 9, 2, True),
    ]
    assert_rows_equal(
        find_duplicate_groups(spark, rows),
        [*expected, (7, 7, 2, True), (7, 7, 2, False)],
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    retained_rows = [
        (3, " "),
        (9, "x"),
        (7, "twice"),
        (7, "same id"),
        (5, "a b"),
        (None, "alone"),
    ]
    duplicate_rows = [(1, None), (None, "x"), (7, "twice"), (4, "ab")]
    documents = with_clashing_columns(
        make_documents(spark, duplicate_rows + retained_rows)
    )
    result = drop_exact_duplicates(documents)
    assert result.dtypes == documents.dtypes
    assert_rows_equal(
        result.select("doc_id", "text", "row"),
        [(*row, "extra") for row in retained_rows],
    )


def test_hashes_only_rows_with_matching_prefilter_keys(spark):
    rows = [(1, "a"), (2, "bbx"), (3, "ccx"), (4, "ccy")]
    digests = find_exact_duplicates(make_documents(spark, rows), prefix_bytes=2).select(
        "doc_id", "text_sha256"
    )
    assert_rows_equal(
        digests,
        [
            (1, None),
            (2, None),
            (3, sha256(b"ccx").hexdigest()),
            (4, sha256(b"ccy").hexdigest()),
        ],
    )


def test_handles_empty_input(spark):
    assert find_duplicate_groups(spark, []).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
