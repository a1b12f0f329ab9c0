"""End-to-end CLI tests, from creating a store to exporting query results."""

import csv
import sqlite3
from contextlib import closing
from datetime import date

import pytest

from fundtrail import cli
from fundtrail.schema import HOLDINGS
from fundtrail.sources.store import HoldingsStore
from tests.building import day, hour, write_landing_file, make_file_body
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_and_read_csv(*args):
        output_dir = tmp_path_factory.mktemp("result") / "csv"
        cli.main([*map(str, args), "--csv", str(output_dir)])
        return [
            row
            for part in sorted(output_dir.glob("*.csv"))
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    return run_and_read_csv


def test_creates_loads_and_queries_store(run, tmp_path):
    store = tmp_path / "store"
    landing = tmp_path / "landing"
    source_file = tmp_path / "today.csv"
    source_file.write_text(make_file_body("T1", "T2", "T3"))
    assert (
        run("register", store, "AAA", source_file.as_uri(), "--header-row", 0)[0][
            "action"
        ]
        == "inserted"
    )

    summary = run("ingest", store, "--summary", "--max-rows", 2)
    assert {row["status"]: row["codes"] for row in summary} == {
        "success": "AAA",
        "skipped": "None",
        "failed": "None",
    }
    write_landing_file(landing, "AAA", day(0), make_file_body("T1"))
    assert [row["status"] for row in run("follow", store, landing)] == ["success"]
    assert run("follow", store, landing) == []

    dates = [
        (row["date_of_pull"], row["num_holdings"])
        for row in run("fund_dates", store, "--etf-code", "AAA")
    ]
    assert dates == [(str(date.today()), "2"), (str(day(0)), "1")]
    assert [row["name"] for row in run("top_holdings", store, "--top-n", 1)] == [
        "Bond T1"
    ]
    assert len(run("bond_history", store, "--ticker", "T1")) == 2


def test_loads_files_uncapped_reports_empty_files_and_applies_restatements(
    run, tmp_path
):
    store = tmp_path / "store"
    landing = tmp_path / "landing"
    run("register", store, "AAA", "unused", "--header-row", 0)
    write_landing_file(landing, "AAA", day(0), make_file_body(*map(str, range(1500))))
    write_landing_file(landing, "AAA", day(1), "")
    assert sorted(
        (row["num_rows"], row["cause"]) for row in run("follow", store, landing)
    ) == [
        ("0", "empty_file"),
        ("1500", ""),
    ]
    write_landing_file(
        landing, "AAA", day(0), make_file_body("T1"), name="restated.csv"
    )
    assert [row["reason"] for row in run("follow", store, landing)] == [
        "already_loaded"
    ]
    assert [row["superseded_rows"] for row in run("restate", store, landing)] == [
        "1500"
    ]


def test_sqlite_import_is_idempotent(run, spark, tmp_path):
    rows = [
        (7, "007", "2025-09-01", None, "Côte", 1.5),
        (120_000, "007", "2025-09-01", "T1", None, None),
    ]
    with closing(sqlite3.connect(tmp_path / "old.db")) as conn, conn:
        conn.execute(
            f"CREATE TABLE holdings ({', '.join(HOLDINGS.names)}, PRIMARY KEY (id))"
        )
        columns = "id, etf_code, date_of_pull, ticker, name, weight_pct, created_at"
        conn.executemany(
            f"INSERT INTO holdings ({columns}) VALUES (?, ?, ?, ?, ?, ?, '2025-09-01 18:00:00')",
            rows,
        )

    command = ("import", tmp_path / "store", tmp_path / "old.db", "--sqlite")
    assert [row["stored_rows"] for row in run(*command)] == ["2"]
    assert run(*command) == []
    assert_rows_equal(
        HoldingsStore(spark, str(tmp_path / "store"))
        .read()
        .select(columns.split(", ")),
        [
            (1, "007", day(0), None, "Côte", 1.5, hour(18)),
            (2, "007", day(0), "T1", None, None, hour(18)),
        ],
    )


def test_usage_errors_exit_with_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no holdings store"):
        run("ingest", tmp_path)
    with pytest.raises(SystemExit):
        run("snapshot_diff", tmp_path)
    assert "required: --old-date, --new-date" in capsys.readouterr().err


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "look_through_exposure" in capsys.readouterr().out
