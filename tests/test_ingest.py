"""Tests for ingestion into a holdings store. All input files, including the malformed ones, are synthetic."""

from dataclasses import replace

import pytest

from fundtrail.operators.cleaning import CleaningRules
from fundtrail.operators.ingest import (
    OUTCOME_COLUMNS,
    Ingest,
    find_failing_feeds,
    summarize,
)
from fundtrail.operators.loading import append_snapshots
from fundtrail.operators.restating import apply_restatements, summarize_restatements
from fundtrail.operators.snapshots import count_snapshot_rows
from fundtrail.schema import FUNDS, LANDED_FILES, RUN_REQUESTS, SNAPSHOT_KEY
from fundtrail.sources.committed import ConcurrentWriteError
from fundtrail.sources.download import download_files
from fundtrail.sources.landing import read_landing, stream_landing
from fundtrail.sources.store import HoldingsStore
from fundtrail.streaming.ingest import IngestStream
from tests.building import (
    SEP_1,
    day,
    make_files,
    make_df,
    funds,
    holdings,
    hour,
    write_landing_file,
    make_file_body,
)
from tests.comparing import assert_rows_equal

GOOD = make_file_body("T1", "T2")


@pytest.fixture
def store(spark, tmp_path):
    return HoldingsStore.create(spark, str(tmp_path / "store"))


def test_daily_run_reports_outcome_per_fund_and_is_idempotent(spark, store):
    cases = {
        "GOOD": (GOOD, "success", None, 2),
        "UNTICKERED": (make_file_body("", ""), "success", None, 2),
        "NOBODY": (None, "failed", "missing_file", 0),
        "CUT": (GOOD + '"open', "failed", "malformed_file", 0),
        "WEIGHTLESS": ("Ticker,Name\nT1,Bond", "failed", "missing_weight_column", 0),
        "BARE": (make_file_body(), "failed", "no_rows", 0),
        "NARROW": ("Weight (%)", "failed", "no_rows", 0),
        "ZEROS": (GOOD.replace("1.5", "0"), "failed", "no_rows", 0),
        "REPEATS": (make_file_body("T1", "-", "-"), "skipped", "duplicate_key", 0),
    }
    files_df = make_files(
        spark, [(code, SEP_1, body) for code, (body, *_) in cases.items()]
    )
    loader = Ingest(store, funds(spark, ABSENT=0, **dict.fromkeys(cases, 0)))
    expected = [(code, SEP_1, *outcome) for code, (_, *outcome) in cases.items()]

    first_run_df = loader.daily(files_df, "2025-09-01")
    rerun_df = loader.daily(files_df, SEP_1, ["GOOD", "GOOD", None, "good"])

    assert_rows_equal(
        first_run_df.select(*SNAPSHOT_KEY, *OUTCOME_COLUMNS),
        [*expected, ("ABSENT", SEP_1, "failed", "missing_file", 0)],
    )
    assert_rows_equal(
        rerun_df.select("etf_code", "reason"),
        [("GOOD", "already_loaded"), ("good", "unknown_fund")],
    )
    assert_rows_equal(
        summarize(rerun_df),
        [("success", 0, "None"), ("skipped", 1, "GOOD"), ("failed", 1, "good")],
    )
    assert_rows_equal(
        count_snapshot_rows(store.read()),
        [("GOOD", SEP_1, 2), ("UNTICKERED", SEP_1, 2)],
    )
    assert store.read().filter("created_at is null").isEmpty()
    assert len(store.loads.writes()) == 1 and store.log.read().count() == len(cases) + 3


def test_empty_fund_list_loads_nothing(spark, store):
    assert (
        Ingest(store, funds(spark, AAA=0))
        .daily(make_files(spark, [("AAA", SEP_1, GOOD)]), SEP_1, [])
        .isEmpty()
    )
    assert not store.has_snapshot("AAA", SEP_1)


def test_backfill_loads_first_valid_file_per_snapshot(spark, store):
    bodies = [None, make_file_body("T1", "T1"), GOOD, make_file_body("T9"), None]
    files_df = make_files(
        spark,
        [
            *(("AAA", SEP_1, body) for body in bodies),
            ("AAA", None, GOOD),
            ("ZZZ", SEP_1, GOOD),
        ],
    )
    outcomes = (
        Ingest(store, funds(spark, AAA=0))
        .backfill(files_df.union(files_df))
        .orderBy("file_id")
        .collect()
    )
    assert [row.reason for row in outcomes] == [
        "missing_file",
        "duplicate_key",
        None,
        "already_loaded",
        "already_loaded",
        "null_key",
        "unknown_fund",
    ]
    assert_rows_equal(store.read().select("id", "ticker"), [(1, "T1"), (2, "T2")])


def test_failing_feeds_excludes_feeds_with_later_successful_load(spark, store):
    bodies_by_fund = {"BROKEN": [GOOD, None, ""], "MENDED": [None, None, GOOD]}
    files_df = make_files(
        spark,
        [
            (code, day(n), body)
            for code, bodies in bodies_by_fund.items()
            for n, body in enumerate(bodies)
        ],
    )
    Ingest(store, funds(spark, BROKEN=0, MENDED=0)).backfill(files_df)
    assert_rows_equal(
        find_failing_feeds(store.log.read()),
        [("BROKEN", day(0), 2, ["malformed_file", "missing_file"])],
    )


def test_requested_run_uses_latest_file_as_of_start_time(spark, store):
    files_df = make_files(
        spark,
        [("AAA", SEP_1, body) for body in (GOOD, None, GOOD, make_file_body("T9"))],
    )
    runs = [
        (1, hour(0), ["AAA"]),
        (2, hour(2.5), None),
        (4, hour(3), ["AAA"]),
        (3, hour(5), None),
        (5, hour(1), []),
    ]
    outcomes_df = Ingest(store, funds(spark, AAA=0)).requested(
        make_df(spark, RUN_REQUESTS, runs), files_df
    )
    expected = [
        (1, "missing_file", 0),
        (2, "missing_file", 0),
        (4, None, 2),
        (3, "already_loaded", 0),
    ]
    assert_rows_equal(outcomes_df.select("run_id", "reason", "num_rows"), expected)


@pytest.mark.parametrize("last_part", [1, 2])
def test_interrupted_run_commits_snapshots_and_outcomes_atomically(
    spark, store, last_part
):
    def interrupt_commit(part):
        if part == last_part:
            raise InterruptedError

    def read_logged_successes():
        return (
            store.log.read()
            .filter("status = 'success'")
            .select(*SNAPSHOT_KEY, "num_rows")
        )

    files_df = make_files(spark, [("AAA", day(n), GOOD) for n in range(9)])
    loader = Ingest(store, funds(spark, AAA=0))
    with pytest.raises(InterruptedError):
        replace(loader, parts=3, before_commit=interrupt_commit).backfill(files_df)
    committed_snapshots = count_snapshot_rows(store.read()).collect()
    assert 0 < len(committed_snapshots) < 9 and {
        row.num_holdings for row in committed_snapshots
    } == {2}
    assert_rows_equal(read_logged_successes(), committed_snapshots)

    assert loader.backfill(files_df).filter("status = 'success'").count() == 9 - len(
        committed_snapshots
    )
    assert_rows_equal(
        count_snapshot_rows(store.read()), [("AAA", day(n), 2) for n in range(9)]
    )
    assert_rows_equal(read_logged_successes(), count_snapshot_rows(store.read()))


def test_only_one_of_two_concurrent_runs_commits(spark, store):
    files_df = make_files(spark, [("AAA", SEP_1, GOOD)])
    loader = Ingest(store, funds(spark, AAA=0))
    with pytest.raises(ConcurrentWriteError):
        replace(loader, before_commit=lambda part: loader.backfill(files_df)).backfill(
            files_df
        )
    assert store.read().count() == 2 and store.log.read().count() == 1


def test_stream_resumes_after_restart_and_tolerates_checkpoint_loss(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    loader = Ingest(store, funds(spark, AAA=0))

    def run_stream(checkpoint_name):
        IngestStream(loader, str(tmp_path / checkpoint_name)).catch_up(
            stream_landing(spark, str(landing_dir))
        )

    write_landing_file(landing_dir, "AAA", day(5), GOOD)
    run_stream("kept")
    write_landing_file(
        landing_dir, "AAA", day(5), make_file_body("T9"), name="restated.csv"
    )
    write_landing_file(landing_dir, "AAA", day(0), GOOD)
    run_stream("kept")
    assert_rows_equal(
        store.log.read().select("status"), [("success",), ("success",), ("skipped",)]
    )
    run_stream("started-afresh")
    assert_rows_equal(
        count_snapshot_rows(store.read()), [("AAA", day(0), 2), ("AAA", day(5), 2)]
    )


def test_failed_downloads_do_not_block_other_funds(spark, store, tmp_path):
    (tmp_path / "up.csv").write_text(GOOD)
    urls = {
        "UP": (tmp_path / "up.csv").as_uri(),
        "DOWN": (tmp_path / "down.csv").as_uri(),
        "TYPO": "no url",
    }
    loader = Ingest(
        store,
        make_df(spark, FUNDS, [(code, None, url, 0) for code, url in urls.items()]),
    )
    outcomes_df = loader.daily(
        download_files(loader.funds_due(SEP_1), SEP_1, connections=1), SEP_1
    )
    expected_reasons = [
        ("UP", None),
        ("DOWN", "missing_file"),
        ("TYPO", "missing_file"),
    ]
    assert_rows_equal(outcomes_df.select("etf_code", "reason"), expected_reasons)
    assert_rows_equal(
        loader.funds_due(SEP_1, ["UP", "DOWN"]).select("etf_code"), [("DOWN",)]
    )


def test_stream_starts_with_empty_landing_directory(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    job = IngestStream(Ingest(store, funds(spark, AAA=0)), str(tmp_path / "job"))
    landing_dir.mkdir()
    query = job.start(
        stream_landing(spark, str(landing_dir)), processingTime="100 milliseconds"
    )
    try:
        write_landing_file(landing_dir, "AAA", SEP_1, GOOD)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(count_snapshot_rows(store.read()), [("AAA", SEP_1, 2)])


def test_truncates_snapshot_and_logs_dropped_rows_only_when_max_rows_is_set(
    spark, store
):
    files_df = make_files(
        spark,
        [("AAA", day(n), make_file_body(*map(str, range(1500)))) for n in range(2)],
    )
    loader = Ingest(store, funds(spark, AAA=0))
    loader.daily(files_df, day(0))
    replace(loader, rules=CleaningRules(max_rows=1000)).daily(files_df, day(1))
    assert_rows_equal(
        count_snapshot_rows(store.read()),
        [("AAA", day(0), 1500), ("AAA", day(1), 1000)],
    )
    assert_rows_equal(
        store.log.read().select("num_rows", "rows_cut"), [(1500, 0), (1000, 500)]
    )


FAILURE_CASES = [
    ("", "malformed_file", "empty_file", None),
    ("\ufeff \r\n", "malformed_file", "empty_file", None),
    (f'{GOOD}T3,"cut\noff', "malformed_file", "unclosed_quote", 3),
    (GOOD, "missing_weight_column", "header_moved", 0),
    (f"One\n\nTwo\n{GOOD}", "malformed_file", "header_moved", 2),
    ("<html>Not found</html>", "malformed_file", "no_header_record", None),
    (f"Title\n{GOOD}1,2,3,4\n1,2,3,4", "malformed_file", "long_record", 4),
    (
        "Title\nTicker,Name\nT1,Bond",
        "missing_weight_column",
        "missing_weight_column",
        None,
    ),
    (f"Title\n{make_file_body()}", "no_rows", "no_rows", None),
]


@pytest.mark.parametrize("source", ["table", "folder"])
def test_failed_files_are_logged_with_cause_and_quarantined_once(
    spark, store, tmp_path, source
):
    files = [("A/1", day(n), body) for n, (body, *_) in enumerate(FAILURE_CASES)] + [
        ("A/1", day(20), f"Title\n{GOOD}")
    ]
    for _, date, body in files:
        write_landing_file(
            tmp_path / "land ing",
            "A%2F1",
            date,
            body,
            "_h.csv" if date == day(20) else "h.csv",
        )
    write_landing_file(tmp_path / "land ing", "A%2F1", day(20), "", "_SUCCESS")
    files_df = (
        make_files(spark, files)
        if source == "table"
        else read_landing(spark, str(tmp_path / "land ing"))
    )
    loader = Ingest(store, funds(spark, **{"A/1": 1}), quarantine=True)

    loader.backfill(files_df)
    log_df = store.log.read().select("reason", "cause", "record_number")
    assert_rows_equal(
        log_df, [(None, None, None), *(failure[1:] for failure in FAILURE_CASES)]
    )
    loader.backfill(files_df)
    assert_rows_equal(
        store.quarantine.read().select("body", "reason", "cause", "record_number"),
        FAILURE_CASES,
    )


def test_restatement_applies_latest_valid_file_newer_than_snapshot_once(spark, store):
    def restate(*files):
        files_df = make_df(
            spark,
            LANDED_FILES,
            [
                (file_id, "AAA", day(days), hour(hours), body)
                for file_id, days, hours, body in files
            ],
        )
        apply_restatements(store, files_df.union(files_df), funds(spark, AAA=0))
        return summarize_restatements(store).drop("etf_code", "total_weight")

    initial_rows = [(day(n), "T1", "Bond T1", 1.5) for n in range(3)]
    append_snapshots(
        store, holdings(spark, "date_of_pull ticker name weight_pct", initial_rows)
    )
    files = [
        (1, 0, 1, make_file_body("T9")),
        (2, 0, 2, GOOD),
        (3, 0, 3, make_file_body("T1", "T1")),
    ]
    files += [
        (4, 1, 0, GOOD),
        (5, 2, 1, GOOD),
        (6, 2, 1, make_file_body("T1")),
        (7, 9, 1, GOOD),
    ]
    unchanged = [(day(1), None, 0, 1), (day(2), None, 0, 1)]
    for _ in range(2):
        assert_rows_equal(restate(*files), [(day(0), 2, 1, 2), *unchanged])
    assert store.next_number() == 2

    assert_rows_equal(
        restate((8, 0, 1_000_000, make_file_body("T8"))),
        [(day(0), 8, 2, 1), *unchanged],
    )
    assert_rows_equal(
        store.superseded.read().select("file_id", "ticker"),
        [(2, "T1"), (8, "T1"), (8, "T2")],
    )
