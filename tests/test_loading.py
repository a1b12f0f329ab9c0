"""Tests for row ID assignment, shuffling and sort order when loading snapshots."""

import re

from fundtrail.operators import loading
from fundtrail.scaling.joins import join_in_shuffle
from fundtrail.session import MAX_GROUP_ROWS
from fundtrail.sources.store import HoldingsStore
from tests.building import day, holdings, with_settings
from tests.comparing import assert_rows_equal

COLUMNS = "id etf_code date_of_pull ticker name"


def make_snapshots(spark, sizes):
    """Build snapshots of the given sizes in reverse row order, with non-contiguous IDs that increase with the ticker."""
    rows = [
        (100 * position + snapshot_idx, code, day(n), f"T{position}", "Bond")
        for snapshot_idx, ((n, code), size) in enumerate(sizes.items())
        for position in range(size, 0, -1)
    ]
    return holdings(spark, COLUMNS, rows)


def test_full_rows_are_shuffled_once_when_snapshots_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys
):
    holdings_df = make_snapshots(
        spark, {(n, code): 3 for n in range(3) for code in "ABCD"}
    )
    writer_cls = type(holdings_df.write)
    original_parquet = writer_cls.parquet

    def explain_and_write(self, *args, **options):
        self._df.explain("formatted")
        original_parquet(self, *args, **options)

    monkeypatch.setattr(writer_cls, "parquet", explain_and_write)
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS: "20"}
    ):
        loading.append_snapshots(
            HoldingsStore.create(spark, str(tmp_path)), holdings_df
        )
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("market_value#" in columns for columns in shuffle_inputs) == 1


def test_fully_loaded_dates_are_not_revalidated(spark, tmp_path, monkeypatch):
    store = HoldingsStore.create(spark, str(tmp_path))
    checked_dates = []
    original_check = loading.check_unique_key

    def spy_check_unique_key(df, place):
        checked_dates.extend(df.select("date_of_pull").distinct().collect())
        return original_check(df, place)

    loading.append_snapshots(store, make_snapshots(spark, {(0, "A"): 2, (1, "A"): 2}))
    monkeypatch.setattr(loading, "check_unique_key", spy_check_unique_key)
    report_df = loading.append_snapshots(
        store, make_snapshots(spark, {(0, "A"): 2, (1, "A"): 2, (1, "B"): 3})
    )
    assert_rows_equal(checked_dates, [(day(1),)])
    assert_rows_equal(
        report_df.select("etf_code", "date_of_pull", "stored_rows"), [("B", day(1), 3)]
    )


def test_partially_loaded_date_shuffles_only_new_snapshots(
    spark, tmp_path, monkeypatch
):
    store = HoldingsStore.create(spark, str(tmp_path))
    shuffled_counts = []

    def spy_join_in_shuffle(df, *args):
        shuffled_counts.extend(df.groupBy("etf_code", "date_of_pull").count().collect())
        return join_in_shuffle(df, *args)

    loading.append_snapshots(store, make_snapshots(spark, {(0, "A"): 5}))
    monkeypatch.setattr("fundtrail.sources.store.join_in_shuffle", spy_join_in_shuffle)
    loading.append_snapshots(store, make_snapshots(spark, {(0, "A"): 5, (0, "B"): 2}))
    assert_rows_equal(store.read().groupBy("etf_code").count(), [("A", 5), ("B", 2)])
    assert_rows_equal(shuffled_counts, [("B", day(0), 2)])


def test_assigns_sequential_ids_and_sorts_files_for_large_and_small_snapshots(
    spark, tmp_path, tiny_limits
):
    first_load = {(0, "B"): 12, (1, "B"): 2}
    second_load = {
        (0, "A"): 3,
        (0, "C"): 13,
        (0, "D"): 1,
        (1, "A"): 11,
        (1, "C"): 4,
        (2, "A"): 5,
    }
    duplicates = [
        (-size * 100 - n, f"BAD{size}", day(1), "T", "Bond")
        for size in (2, 9)
        for n in range(size)
    ]
    store = HoldingsStore.create(spark, str(tmp_path))
    loading.append_snapshots(store, make_snapshots(spark, first_load))
    loading.append_snapshots(
        store,
        make_snapshots(spark, first_load | second_load).union(
            holdings(spark, COLUMNS, duplicates)
        ),
    )

    expected = []
    for load_number, sizes in enumerate([first_load, second_load]):
        rows = [
            (code, day(n), position, f"T{position}")
            for (n, code), size in sizes.items()
            for position in range(1, size + 1)
        ]
        expected += [
            (row_id, *row)
            for row_id, row in enumerate(rows, store.first_id(load_number))
        ]
    stored_df = store.loads.read()
    assert_rows_equal(
        stored_df.select("id", "etf_code", "date_of_pull", "source_row", "ticker"),
        expected,
    )
    for path in stored_df.inputFiles():
        keys = (
            spark.read.schema("etf_code string, ticker string").parquet(path).collect()
        )
        assert keys == sorted(keys)
