"""Tests for counting position changes across many date pairs in one batch."""

import re
from random import Random

import pytest

from fundtrail.operators.comparison import count_changes
from fundtrail.scaling.joins import join_in_shuffle
from fundtrail.session import MAX_GROUP_ROWS
from tests.building import day, make_df, holdings, with_settings
from tests.comparing import assert_rows_equal

COLUMNS = "etf_code date_of_pull ticker name weight_pct"
DATE_PAIRS = "etf_code string, old_date date, new_date date"

_random = Random(11)
SNAPSHOT_SIZES = {("LONG", n): 6 for n in range(12)} | {
    ("LONG", 5): 70,
    ("SHORT", 0): 3,
    ("SHORT", 1): 4,
    ("UNASKED", 1): 70,
}
ROWS = [
    (
        code,
        day(n),
        _random.choice([None, "A", "B"]),
        _random.choice([None, "X"]),
        _random.choice([None, 0.0, 1.0, 2.0]),
    )
    for (code, n), size in SNAPSHOT_SIZES.items()
    for _ in range(size)
]
PAIRS = [
    *(("LONG", day(n), day(n + 1)) for n in [0, 1, 2, 3, 4, 5, 6, 9, 10]),
    ("LONG", None, day(0)),
    ("LONG", day(0), day(11)),
    ("LONG", day(10), day(2)),
    ("LONG", day(3), day(3)),
    ("SHORT", day(0), day(1)),
    ("SHORT", day(1), day(8)),
]


def brute_force_change_counts(code, old_date, new_date):
    def get_weights(date, position):
        return [row[4] for row in ROWS if row[:4] == (code, date, *position)] or [None]

    positions = {
        row[2:4] for row in ROWS if row[0] == code and row[1] in (old_date, new_date)
    }
    pairs = [
        (old, new)
        for key in positions
        for old in get_weights(old_date, key)
        for new in get_weights(new_date, key)
    ]
    flags = [(old is None, new is None, (old or 0) != (new or 0)) for old, new in pairs]
    added, removed, changed = map(sum, zip(*flags))
    # The added and changed counts are unknown (null) when there is no old date.
    return (
        code,
        old_date,
        new_date,
        len(pairs),
        old_date and added,
        removed,
        old_date and changed,
    )


@pytest.mark.parametrize("rows_per_task", ["5", "30", "1000"])
def test_counts_are_independent_of_partitioning(spark, rows_per_task):
    pairs_df = make_df(spark, DATE_PAIRS, [*PAIRS, ("SHORT", day(3), day(4))])
    with with_settings(spark, {MAX_GROUP_ROWS: rows_per_task}):
        counts = count_changes(holdings(spark, COLUMNS, ROWS), pairs_df)
        assert_rows_equal(counts, [brute_force_change_counts(*pair) for pair in PAIRS])


def test_positions_are_shuffled_once_when_pairs_cannot_be_broadcast(spark, capsys):
    with with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS: "300"}
    ):
        count_changes(
            holdings(spark, COLUMNS, ROWS), make_df(spark, DATE_PAIRS, PAIRS)
        ).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("ticker#" in columns for columns in exchange_inputs) == 1


def test_unreferenced_snapshots_are_filtered_before_shuffle(spark, monkeypatch):
    shuffled_counts = []

    def join_spy(df, *args):
        shuffled_counts.extend(df.groupBy("etf_code", "date_of_pull").count().collect())
        return join_in_shuffle(df, *args)

    monkeypatch.setattr("fundtrail.operators.comparison.join_in_shuffle", join_spy)
    pair = ("SHORT", day(0), day(1))
    counts = count_changes(
        holdings(spark, COLUMNS, ROWS), make_df(spark, DATE_PAIRS, [pair])
    )
    assert_rows_equal(counts, [brute_force_change_counts(*pair)])
    assert_rows_equal(shuffled_counts, [("SHORT", day(0), 3), ("SHORT", day(1), 4)])
