"""Tests for streaming jobs with out-of-order data, restarts and micro-batch replay after a failure."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from fundtrail.operators.loading import append_snapshots
from fundtrail.plans import streams
from fundtrail.schema import HOLDINGS, LANDED_FILES, RUN_REQUESTS
from fundtrail.sources import committed
from fundtrail.sources.store import HoldingsStore
from fundtrail.streaming.aggregates import CountryExposureStream, FundStatsStream
from fundtrail.streaming.holdings import (
    SnapshotChangeStream,
    TopHoldingsStream,
    YieldAlertStream,
)
from fundtrail.streaming.requests import UnservedRequestStream
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.building import SEP_1, day, make_df, holdings, hour, with_settings
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def append_and_run_stream(job, *batches):
    """Append a batch to each input, then resume the job from its checkpoint and process all available data."""
    input_streams = []
    for n, batch_df in enumerate(batches):
        batch_df.coalesce(1).write.mode("append").parquet(f"{job.folder}/input{n}")
        input_streams.append(
            job.spark.readStream.schema(batch_df.schema).parquet(
                f"{job.folder}/input{n}"
            )
        )
    job.catch_up(*input_streams)


def append_and_fail_after_commit(table, job, *batches):
    """Run the job on `batches`, failing after the commit to `table` but before the micro-batch is marked complete."""
    publish = table.publish

    def publish_and_fail(*args):
        publish(*args)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(table, "publish", publish_and_fail)
        append_and_run_stream(job, *batches)


@pytest.mark.parametrize("name", ["stream_country_exposure", "stream_yield_alerts"])
def test_replay_is_unaffected_by_compaction_and_rejects_existing_output(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(committed, "_MAX_WRITES", 2)
    data_dir = write_tables(
        tmp_path, {"holdings": generate_edge_case_tables(seed=5)["holdings"]}
    )
    replay = partial(
        getattr(streams, name), spark, data_dir, deliveries=4, output=f"{tmp_path}/job"
    )
    assert_matches_sql(replay(), name, data_dir)
    with pytest.raises(FileExistsError):
        replay()


def test_store_stream_reads_incrementally_and_ignores_uncommitted_loads_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(committed, "_MAX_WRITES", 2)
    store = HoldingsStore.create(spark, f"{tmp_path}/store")
    job = FundStatsStream(spark, f"{tmp_path}/job")

    def refresh_stats():
        job.catch_up(store.read_stream())
        return job.result().select("records", "dates", "last_date")

    assert_rows_equal(refresh_stats(), [])
    append_snapshots(
        store, holdings(spark, "date_of_pull", [(day(0),), (day(1),), (day(1),)])
    )
    assert_rows_equal(refresh_stats(), [(3, 2, day(1))])
    store.stage(store.loads.read(), number=1)
    append_snapshots(store, holdings(spark, "date_of_pull", [(day(2),)]))
    append_snapshots(store, holdings(spark, "date_of_pull", [(day(3),)]))
    assert len(store.loads.writes()) == 2
    assert_rows_equal(refresh_stats(), [(5, 4, day(3))])


def test_uses_rocksdb_state_store_with_default_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    holdings(session, "ticker", [("T",)]).write.parquet(f"{tmp_path}/input")
    stream = session.readStream.schema(HOLDINGS).parquet(f"{tmp_path}/input")
    query = CountryExposureStream(session, f"{tmp_path}/job").start(stream)
    query.awaitTermination()
    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_top_holdings_keeps_latest_snapshot_and_ignores_late_data(spark, tmp_path):
    job = TopHoldingsStream(spark, str(tmp_path))
    columns = "date_of_pull weight_pct"
    append_and_run_stream(job, holdings(spark, columns, [(day(1), 5.0), (day(1), 4.0)]))
    append_and_run_stream(job, holdings(spark, columns, [(day(2), 1.0)]))
    append_and_run_stream(job, holdings(spark, columns, [(day(0), 9.0)]))
    assert_rows_equal(
        job.result().select("date_of_pull", "place", "weight_pct"), [(day(2), 1, 1.0)]
    )

    job.progress = str(tmp_path / "lost")
    with pytest.raises(RuntimeError, match="lost its progress"):
        append_and_run_stream(job, holdings(spark, columns, []))


def test_backfilled_snapshot_recomputes_next_day_change_counts(spark, tmp_path):
    job = SnapshotChangeStream(spark, str(tmp_path))
    columns = "date_of_pull ticker weight_pct"
    append_and_run_stream(
        job, holdings(spark, columns, [(day(0), "A", 1.0), (day(2), "B", 1.0)])
    )
    assert_rows_equal(job.result(), [("AAA", day(2), day(0), 1, 1, 2)])
    append_and_run_stream(job, holdings(spark, columns, [(day(1), "B", 1.0)]))
    assert_rows_equal(
        job.result(),
        [("AAA", day(1), day(0), 1, 1, 2), ("AAA", day(2), day(1), 0, 0, 0)],
    )


def test_yield_alerts_emit_exactly_once_and_preserve_baselines_across_failures_and_late_data(
    spark, tmp_path
):
    def make_batch(*quotes):
        rows = [
            (hour(arrival_hour), day(pull_day), "T", "Bond", ytm)
            for arrival_hour, pull_day, ytm in quotes
        ]
        return holdings(spark, "created_at date_of_pull ticker name ytm_pct", rows)

    job = YieldAlertStream(spark, str(tmp_path))
    append_and_run_stream(job, make_batch((0, 1, 3.6)))
    append_and_fail_after_commit(
        job.table, job, make_batch((1, 0, 9.0), (2, 3, 4.1), (3, 2, 9.0), (4, 3, 9.0))
    )
    append_and_run_stream(job, make_batch((5, 4, None), (6, 5, 4.5), (7, 6, 3.0)))
    assert_rows_equal(
        job.result().select(
            "date_of_pull", "previous_date", "previous_ytm", "ytm_change"
        ),
        [(day(3), day(1), 3.6, 0.5), (day(6), day(5), 4.5, -1.5)],
    )


def test_unserved_requests_are_overdue_until_matched_and_emitted_once_on_close(
    spark, tmp_path
):
    def make_runs(*rows):
        return make_df(
            spark,
            RUN_REQUESTS,
            [(run_id, hour(start_hour), codes) for run_id, start_hour, codes in rows],
        )

    def make_files(*rows):
        return make_df(
            spark,
            LANDED_FILES,
            [
                (0, code, SEP_1, hour(arrival_hour), body)
                for code, arrival_hour, body in rows
            ],
        )

    def collect_codes(requests):
        return sorted(row.etf_code for row in requests.collect())

    job = UnservedRequestStream(spark, str(tmp_path))
    codes = [
        "TOO_EARLY",
        "JUST_EARLY",
        "JUST_IN_TIME",
        "TOO_LATE",
        "TOO_LATE",
        "FAILED",
        None,
    ]
    append_and_run_stream(
        job,
        make_runs((1, 10, codes), (2, 10, None)),
        make_files(("TOO_EARLY", -14.01, ""), ("JUST_EARLY", -14, "")),
    )
    assert collect_codes(job.overdue(hour(11))) == []
    assert collect_codes(job.overdue(hour(13))) == [
        "FAILED",
        "JUST_IN_TIME",
        "TOO_EARLY",
        "TOO_LATE",
    ]

    landed_files = make_files(
        ("FAILED", 9, None),
        ("JUST_IN_TIME", 11, ""),
        ("TOO_LATE", 11.01, ""),
        ("OTHER", 13, ""),
    )
    append_and_fail_after_commit(job.table, job, make_runs(), landed_files)
    append_and_run_stream(
        job, make_runs((3, 23, ["AT_THE_END", "OTHER"])), make_files()
    )
    assert (
        collect_codes(job.overdue(hour(13))) == ["FAILED", "TOO_EARLY", "TOO_LATE"]
        and job.result().isEmpty()
    )

    job.close()
    job.close()
    assert collect_codes(job.result()) == [
        "AT_THE_END",
        "FAILED",
        "TOO_EARLY",
        "TOO_LATE",
    ]
    with pytest.raises(RuntimeError, match="closed"):
        append_and_run_stream(job, make_runs(), make_files())


def test_unserved_requests_are_independent_of_arrival_order(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    rng = Random(2)
    runs = tables["run_requests"]
    landed_files = rng.sample(tables["holdings_files"], 45)

    def matches_request(code, started_at, _, file_code, date, landed_at, body):
        within_window = (
            timedelta(hours=-24) <= landed_at - started_at <= timedelta(hours=1)
        )
        return (
            (file_code, date) == (code, started_at.date())
            and body is not None
            and within_window
        )

    requests = [
        (run_id, code, ts)
        for run_id, ts, codes in runs
        for code in set(codes or []) - {None}
    ]
    unserved = [
        (run_id, code, ts)
        for run_id, code, ts in requests
        if not any(matches_request(code, ts, *file) for file in landed_files)
    ]
    assert 0 < len(unserved) < len(requests)

    job = UnservedRequestStream(spark, str(tmp_path))
    files_desc = sorted(landed_files, key=lambda f: f[3], reverse=True)
    for batch_idx in range(3):
        files_batch = make_df(
            spark, LANDED_FILES, files_desc[15 * batch_idx : 15 * batch_idx + 15]
        )
        append_and_run_stream(
            job,
            make_df(spark, RUN_REQUESTS, runs[batch_idx::3] + runs[:4]),
            files_batch,
        )
    job.close()
    assert_rows_equal(job.result(), unserved)
