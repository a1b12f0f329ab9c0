"""Check the skew-handling utilities against brute-force results."""

import itertools
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from fundtrail.scaling import joins, ordering
from fundtrail.scaling.components import find_connected_components
from fundtrail.scaling.id_filter import IdFilter
from tests.building import make_df
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("tiny_limits")

_random = Random(5)
GROUPS = {
    key: [_random.choice([None, None, None, 1, 2, 2, 7]) for _ in range(size)]
    for key, size in {"hot": 300, None: 41, "small": 4, "single": 1}.items()
}


@pytest.fixture
def rows(spark):
    records = [
        (key, n, value)
        for key, values in GROUPS.items()
        for n, value in enumerate(values)
    ]
    return make_df(
        spark, "key string, n int, value int", Random(6).sample(records, len(records))
    )


def expected(window_fn):
    return [
        (key, n, value, window_fn(values, n))
        for key, values in GROUPS.items()
        for n, value in enumerate(values)
    ]


def test_rows_are_numbered_across_slices(rows):
    numbered_df = ordering.number_rows(rows, ["key"], [desc("n")], "place")
    assert_rows_equal(numbered_df, expected(lambda values, n: len(values) - n))


def test_running_sum_accumulates_across_slices(rows):
    running_sum_df = ordering.running_sum(
        rows, ["key"], ["n"], coalesce("value", lit(0)), "total"
    )
    assert_rows_equal(
        running_sum_df, expected(lambda values, n: sum(filter(None, values[: n + 1])))
    )


def test_last_value_is_forward_filled_across_all_null_slices(rows):
    filled_df = ordering.last_value_before(
        rows, ["key"], ["n"], when(col("value") == 7, col("n")), "last"
    )
    assert_rows_equal(
        filled_df,
        expected(
            lambda values, n: max((i for i in range(n) if values[i] == 7), default=None)
        ),
    )


def test_medians_are_exact(rows):
    non_null_values = {
        key: list(filter(None, values)) for key, values in GROUPS.items()
    }
    value_medians = [
        (key, len(values), float(statistics.median(values)))
        for key, values in non_null_values.items()
        if values
    ]
    assert_rows_equal(ordering.exact_median(rows, ["key"], "value"), value_medians)
    index_medians = [
        (key, len(values), (len(values) - 1) / 2) for key, values in GROUPS.items()
    ]
    assert_rows_equal(ordering.exact_median(rows, ["key"], "n"), index_medians)


def test_tiled_self_join_emits_each_pair_once(spark):
    members_df = make_df(
        spark,
        "key int, n int",
        [(key, n) for key, size in enumerate([25, 2, 1]) for n in range(size)],
    )
    expected_pairs = [(0, *pair) for pair in itertools.combinations(range(25), 2)] + [
        (1, 0, 1)
    ]
    assert_rows_equal(joins.pair_members(members_df, ["key"], "n"), expected_pairs)


def test_tile_size_is_bounded_for_hot_key(spark):
    tiled_df = joins.tile(spark.range(200), "left", col("id"), lit(200), lit(200))
    assert (
        tiled_df.groupBy(*joins.TILE_KEY).count().agg(F.max("count")).first()[0] <= 10
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(7).sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 140)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected_roots = [
        *((n, 0) for n in range(1, 64)),
        *((n, 100) for n in [*range(101, 140), 200]),
        (401, 400),
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, "a int, b int", edges), "a", "b"),
        expected_roots,
    )


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(50_000)
    id_filter = IdFilter(ids_df.filter("id % 10 = 0"), "id")
    matched_df = id_filter.passed(ids_df)
    assert matched_df.filter("id % 10 = 0").count() == 5000
    assert matched_df.count() == 50_000 - id_filter.refused(ids_df).count() < 5050
