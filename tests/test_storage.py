"""Committed tables, the store, the registry, the position master, exports and working tables."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fundtrail import filesystem
from fundtrail.operators import exposure
from fundtrail.operators.loading import append_snapshots
from fundtrail.operators.position_master import PositionMaster
from fundtrail.plans import history, models, reports
from fundtrail.scaling.lineage import materialize, working_tables
from fundtrail.schema import FUND_EDITS, HOLDINGS
from fundtrail.session import new_work_folder
from fundtrail.sources import committed
from fundtrail.sources.committed import (
    CommitLog,
    CommittedTable,
    ConcurrentWriteError,
    KeyedTable,
    Write,
)
from fundtrail.sources.csv_export import export_csv, read_exported_csv
from fundtrail.sources.registry import FundRegistry
from fundtrail.sources.reports import MonthlyReports
from fundtrail.sources.store import HoldingsStore
from tests.building import OCT_1, SEP_1, day, make_df, funds, holdings, hour
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_readers_see_only_published_writes_as_of_when_they_read(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    earlier = table.read()
    table.stage(spark.range(90, 99), 1)
    table.append(spark.range(1, 2))
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace(table.read().filter("id = 1"))
    assert_rows_equal(table.read(), [(1,)])
    assert_rows_equal(earlier, [(0,)])


def test_appending_a_key_replaces_all_its_rows_also_when_writes_are_folded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(committed, "_MAX_WRITES", 2)
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], bucket_by="key"
    )
    for rows in (
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4)],
        [("c", 5), ("c", 6)],
        [("b", 7)],
    ):
        table.append(make_df(spark, table.schema, rows))
    assert [write.number for write in table.writes()] == [2, 3]
    assert_rows_equal(table.read(), [("a", 4), ("b", 7), ("c", 5), ("c", 6)])
    assert_rows_equal(
        table.read_matching(make_df(spark, "key string", [("c",), ("c",), ("d",)])),
        [("c", 5), ("c", 6)],
    )


def test_folding_keeps_the_writes_few_and_leaves_a_large_one_alone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(committed, "_MAX_WRITES", 4)
    table = CommittedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(100_000))
    (large,) = table.writes()
    for _ in range(8):
        table.append(spark.range(1))
    assert (
        table.writes()[0] == large
        and len(table.writes()) <= 4
        and table.read().count() == 100_008
    )


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_of_racing_writers_one_takes_each_number(spark, tmp_path, through_hadoop):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.racing.link./table", tmp_path.as_uri()
    )
    path = "viewfs://racing/table" if through_hadoop else str(tmp_path)

    def race(number, writer):
        try:
            CommitLog(spark, path).publish(number, Write("data", number, writer))
        except ConcurrentWriteError:
            return ""
        return writer

    # Hadoop's rename is not atomic on a local disk, so there the writers take turns.
    with ThreadPoolExecutor(1 if through_hadoop else 4) as pool:
        winners = [
            "".join(pool.map(race, [number] * 4, "abcd")) for number in range(20)
        ]
    assert winners == [write.write_id for write in CommitLog(spark, path).in_force()]


def test_ids_stay_unique_over_an_adopted_history_and_several_loads(spark, tmp_path):
    def pulls(*days):
        rows = [
            (code, day(n), ticker, "2030-01-05")
            for code in "BA"
            for n in days
            for ticker in ("T2", "T1")
        ]
        return holdings(spark, "etf_code date_of_pull ticker maturity", rows)

    pulls(0).write.parquet(f"{tmp_path}/history")
    store = HoldingsStore.create(spark, f"{tmp_path}/store", f"{tmp_path}/history")
    append_snapshots(store, pulls(1, 2))
    append_snapshots(store, pulls(3))
    assert [row.ticker for row in store.read().orderBy("id").collect()] == [
        "T2",
        "T1",
    ] * 8
    results = {
        models.impute_missing_yields(spark, store.path): 16,
        history.latest_holdings(spark, store.path): 4,
        history.holdings_on_date(spark, store.path, date_of_pull=str(day(1))): 4,
    }
    for result, rows in results.items():
        assert result.count() == result.select("id").distinct().count() == rows


def test_a_store_is_created_once_and_reads_with_the_full_schema(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        HoldingsStore(spark, path)
    empty = HoldingsStore.create(spark, path).read()
    assert empty.isEmpty() and empty.schema.simpleString() == HOLDINGS.simpleString()

    append_snapshots(
        HoldingsStore(spark, path),
        holdings(spark, "id etf_code", [(70, "007"), (30, "007")]),
    )
    store = HoldingsStore.create(spark, path)
    assert store.read().dtypes == empty.dtypes
    assert_rows_equal(
        store.read().select("id", "etf_code", "created_at"),
        [(1, "007", hour(0)), (2, "007", hour(0))],
    )


def test_a_store_adopts_a_history_without_copying_it(spark, tmp_path):
    holdings(spark, "ticker", [("OLD",)]).write.parquet(f"{tmp_path}/history")
    HoldingsStore.create(spark, f"{tmp_path}/store", f"{tmp_path}/history")
    store = HoldingsStore(spark, f"{tmp_path}/store")
    append_snapshots(
        store,
        holdings(spark, "date_of_pull ticker", [(SEP_1, "RESTATED"), (OCT_1, "NEW")]),
    )
    assert_rows_equal(store.read().select("ticker"), [("OLD",), ("NEW",)])
    assert store.loads.read().count() == 1
    with pytest.raises(ValueError):
        HoldingsStore.create(spark, f"{tmp_path}/store", f"{tmp_path}/another")


def test_snapshots_that_break_a_rule_are_refused_whole(spark, tmp_path):
    rows = [
        *[("REPEATS", SEP_1, ticker, "Bond") for ticker in ("T", "-", "-")],
        *[("NULLS", SEP_1, None, "Bond")] * 2,
        ("UNDATED", None, "T", "Bond"),
        (None, SEP_1, "T", "Bond"),
    ]
    store = HoldingsStore.create(spark, str(tmp_path))
    report = append_snapshots(
        store, holdings(spark, "etf_code date_of_pull ticker name", rows)
    )
    expected = [
        ("REPEATS", 3, 1, 2, 0),
        ("NULLS", 2, 0, None, 2),
        ("UNDATED", 1, 0, None, 0),
        (None, 1, 0, None, 0),
    ]
    assert_rows_equal(report.drop("date_of_pull"), expected)
    assert_rows_equal(store.read().select("etf_code"), [("NULLS",)] * 2)


def test_the_last_edit_replaces_a_whole_entry_and_applying_it_again_changes_nothing(
    spark, tmp_path
):
    rows = [
        (1, "AAA", None, "last", 3, hour(2)),
        (2, "AAA", "A", "first", 4, hour(1)),
        (3, "NEW", "N", "u", 9, hour(0)),
    ]
    edits = make_df(spark, FUND_EDITS, rows)
    registry = FundRegistry(spark, str(tmp_path)).start_with(funds(spark, AAA=9, BBB=9))
    entries = [
        ("AAA", None, "last", 3),
        ("BBB", "Fund BBB", "unused", 9),
        ("NEW", "N", "u", 9),
    ]
    actions = ["updated", "unchanged", "inserted"]
    assert_rows_equal(
        registry.apply(edits),
        [(*entry, action) for entry, action in zip(entries, actions)],
    )
    assert_rows_equal(
        registry.start_with(funds(spark, ZZZ=1)).apply(edits),
        [(*entry, "unchanged") for entry in entries],
    )


def test_the_position_master_takes_late_and_repeated_loads(spark, tmp_path):
    columns = "id date_of_pull ticker weight_pct"
    recent = holdings(
        spark,
        columns,
        [(8, day(5), None, 9.0), (7, day(5), None, None), (6, day(4), "SOLD", 2.0)],
    )
    late = holdings(spark, columns, [(9, day(0), None, 1.0)])
    master = PositionMaster(spark, str(tmp_path))
    for load in (recent, late, recent):
        master.merge(load)
    assert_rows_equal(
        master.read().select(
            "ticker", "first_date", "last_date", "weight_pct", "is_held"
        ),
        [(None, day(0), day(5), None, True), ("SOLD", day(4), day(4), 2.0, False)],
    )


# Made-up texts that CSV tools are known to mangle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    "007",
    "#",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\n",
    "\r",
    "a\r\nb",
    '"\0',
    "债",
]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.floats(allow_nan=False)),
        max_size=30,
    )
)
def test_exported_csv_reads_back_exactly_here_and_elsewhere(
    spark, tmp_path_factory, drawn
):
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*drawn, *((text, -math.inf) for text in EDGE_CASE_STRINGS)]
        )
    ]
    original = make_df(spark, "n int, text string, number double", rows)
    folder = tmp_path_factory.mktemp("csv") / "out"
    export_csv(original.coalesce(1), str(folder))
    assert (
        sorted(
            map(tuple, read_exported_csv(spark, str(folder), original.schema).collect())
        )
        == rows
    )
    with next(folder.glob("*.csv")).open(newline="", encoding="utf-8") as exported:
        assert [record["text"] for record in csv.DictReader(exported)] == [
            text or "" for _, text, _ in rows
        ]


def test_any_result_can_be_exported_but_never_over_another(spark, tmp_path):
    rows = [(["a,b", ""], hour(1 / 7), True, SEP_1), (None, None, None, None)]
    result = make_df(
        spark, "added array<string>, at timestamp, ok boolean, day date", rows
    )
    folder = f"{tmp_path}/out"
    export_csv(result, folder)
    assert_rows_equal(read_exported_csv(spark, folder, result.schema), rows)
    with pytest.raises(AnalysisException):
        export_csv(result, folder)


def test_a_long_export_is_cut_into_files_that_tasks_can_share(spark, tmp_path):
    result = spark.range(600_000, numPartitions=1)
    folder = tmp_path / "out"
    export_csv(result, str(folder))
    written = [file.read_text().splitlines() for file in sorted(folder.glob("*.csv"))]
    assert [(lines[0], len(lines) - 1) for lines in written] == [
        ("id", 250_000),
        ("id", 250_000),
        ("id", 100_000),
    ]
    read_back = read_exported_csv(spark, str(folder), result.schema)
    assert read_back.count() == read_back.intersect(result).count() == 600_000


def test_publishing_a_month_again_replaces_that_month_only(spark, tmp_path):
    def report(september_yield, october_yield, month=None):
        pulled = holdings(
            spark,
            "date_of_pull ytm_pct",
            [(SEP_1, september_yield), (OCT_1, october_yield)],
        )
        return exposure.monthly_fund_report(pulled, funds(spark, AAA=9), month)

    published = MonthlyReports(spark, str(tmp_path))
    published.publish(report(4.0, 5.0))
    published.publish(report(1.0, 7.0, month="2025-10-15"))
    assert_rows_equal(
        published.read().select("month", "avg_ytm", "ytm_change"),
        [(SEP_1, 4.0, None), (OCT_1, 7.0, 6.0)],
    )
    assert sorted(published.folders()) == ["2025-09-01", "2025-10-01"]
    assert all(
        list(Path(folder).glob("*.csv")) for folder in published.folders().values()
    )


def test_the_overview_writes_all_its_sections(spark, sample_dir, tmp_path):
    reports.store_overview_report(spark, sample_dir, output=str(tmp_path))
    for section in ("table_stats", "fund_stats", "all_dates", "top_holdings"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{section}"), section, sample_dir
        )


def test_only_the_working_tables_made_in_a_block_are_removed_with_it_and_the_others_at_exit(
    spark,
):
    def folder_of(table):
        return Path(urlparse(table.inputFiles()[0]).path).parent

    outside = folder_of(materialize(spark.range(3)))
    with working_tables(spark):
        inside = folder_of(materialize(spark.range(3)))
        assert inside.exists()
    assert outside.exists() and not inside.exists()
    system, location = filesystem._get_fs_and_path(spark, outside.as_uri())
    assert system.cancelDeleteOnExit(location)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_goes_to_the_shared_folder_and_never_to_a_local_one_on_a_cluster():
    shared = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_folder(shared, "work").startswith("hdfs:///shared/fundtrail/work-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_work_folder(make_fake_session(master, {}), "work")
