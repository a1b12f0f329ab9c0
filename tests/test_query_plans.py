"""Check physical plans for performance problems that would go unnoticed on small datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fundtrail.operators import cleaning, snapshots
from fundtrail.operators.loading import append_snapshots
from fundtrail.plans.catalog import get_example_jobs
from fundtrail.session import MAX_GROUP_ROWS
from fundtrail.sources.provider_files import is_large, scan_files
from fundtrail.sources.store import HoldingsStore
from fundtrail.streaming.holdings import YieldAlertStream
from tests.building import (
    day,
    make_files,
    funds,
    holdings,
    make_file_body,
    with_settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, sample_dir, plan_of):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: plan_of(get_example_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "clean_raw_records_lossless": 0,
        "bond_history_lookups": 0,
        "clean_raw_records": 1,
        "country_exposure": 1,
        "maturity_ladder": 1,
        "price_yield_moves": 1,
        "rolling_yield_volatility": 1,
        "price_yield_sensitivity": 1,
        "stale_snapshots": 2,
        "snapshot_diff": 3,
        "snapshot_diff_summary": 3,
        "select_funds": 4,
    }.items(),
)
def test_plan_has_expected_shuffle_count_and_no_python_udf_cross_join_or_broadcast(
    job_plan, name, shuffles
):
    plan = job_plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    ["top_holdings", "top_weight_changes", "fund_daily_profile", "clean_raw_records"],
)
def test_window_group_limit_is_applied_before_shuffle(job_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", job_plan(name))


@pytest.mark.parametrize(
    "name",
    ["scan_holdings_csv", "clean_holdings", "malformed_files", "locate_header_rows"],
)
def test_each_file_is_split_into_records_once(job_plan, name):
    assert job_plan(name).count("FEFF") == 1


@pytest.mark.parametrize("name", ["scan_holdings_csv", "clean_holdings"])
def test_shuffles_whole_files_but_not_parsed_records(job_plan, name):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", job_plan(name), re.MULTILINE
    )
    assert shuffle_inputs and not any(
        "source_row" in columns for columns in shuffle_inputs
    )


def test_scans_use_predicate_pushdown_and_column_pruning(job_plan):
    assert "EqualTo(etf_code,ALLBND)" in job_plan("bond_history")
    assert "EqualTo(date_of_pull,2025-09-01)" in job_plan("holdings_on_date")
    assert "ReadSchema: struct<etf_code:string,date_of_pull:date>" in job_plan(
        "fund_stats"
    )
    assert "body" not in job_plan("skip_loaded")


def test_store_reads_prune_date_partitions(spark, tmp_path, plan_of):
    store = HoldingsStore.create(spark, str(tmp_path))
    append_snapshots(
        store, holdings(spark, "date_of_pull", [(day(n),) for n in range(3)])
    )
    for result_df in (
        snapshots.latest_holdings(store.read()),
        snapshots.holdings_on_date(store.read(), day(2)),
    ):
        assert re.search(
            rf"PartitionFilters: .*date_of_pull#\d+ = {day(2)}", plan_of(result_df)
        )


def test_backfill_filters_files_by_date_and_id_before_shuffling_bodies(
    job_plan, monkeypatch
):
    plans = []
    original_materialize = cleaning.materialize

    def spy_materialize(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **options)

    monkeypatch.setattr(cleaning, "materialize", spy_materialize)
    job_plan("ingest_backfill")
    plan_above_scan = plans[0][
        : re.search(r"FileScan parquet \[[^]]*body", plans[0]).start()
    ]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert "_bits" in pre_shuffle_plan and re.search(
        r"date_of_pull#\d+ IN", pre_shuffle_plan
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, tiny_limits):
    records_df = scan_files(
        make_files(spark, [("AAA", day(0), make_file_body(*map(str, range(200))))]),
        funds(spark, AAA=0),
    )
    assert records_df.select(spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize("max_rows", [None, 150])
def test_deferring_large_files_to_second_pass_preserves_results(spark, max_rows):
    bodies = [
        make_file_body(*map(str, range(200))),
        make_file_body("small"),
        None,
        "",
        "x" * 1000,
    ]
    files_df = make_files(
        spark, [("AAA", day(n), body) for n, body in enumerate(bodies)]
    )
    inputs = (
        files_df.union(files_df),
        funds(spark, AAA=0),
        cleaning.CleaningRules(max_rows),
    )
    expected = cleaning.clean_files_with_faults(*inputs).collect()
    with with_settings(spark, {MAX_GROUP_ROWS: "50"}):
        assert files_df.filter(is_large(spark)).count() == 2
        assert Counter(
            cleaning.materialize_cleaned_files(*inputs).collect()
        ) == Counter(expected)


def test_single_fund_batch_reads_one_state_bucket(spark, tmp_path, plan_of):
    state = YieldAlertStream(spark, str(tmp_path)).baselines
    state.append(holdings(spark, "etf_code", [(f"F{n}",) for n in range(50)]))
    matched_df = state.read_matching(
        holdings(spark, "etf_code", [("F7",)]).select("etf_code")
    )
    assert matched_df.count() == 1 and re.search(
        r"PartitionFilters: .*bucket#\d+L = \d+\)", plan_of(matched_df)
    )
