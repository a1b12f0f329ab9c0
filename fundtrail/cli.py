"""Command-line interface to set up a store, ingest and restate holdings, or run any job by name."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtrail.functions.dates import as_date
from fundtrail.operators.cleaning import CleaningRules
from fundtrail.operators.ingest import Ingest, summarize
from fundtrail.operators.loading import append_snapshots
from fundtrail.operators.restating import apply_restatements
from fundtrail.plans.catalog import get_all_jobs
from fundtrail.scaling.lineage import working_tables
from fundtrail.schema import FUND_EDITS, HOLDINGS
from fundtrail.session import get_session
from fundtrail.sources.committed import ConcurrentWriteError
from fundtrail.sources.csv_export import export_csv
from fundtrail.sources.download import download_files
from fundtrail.sources.landing import (
    read_empty_and_hidden_files,
    read_landing,
    stream_landing,
)
from fundtrail.sources.sqlite import read_sqlite_holdings
from fundtrail.sources.store import HoldingsStore
from fundtrail.streaming.ingest import IngestStream

_DEFAULT_HEADER_ROW = 9


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it to a directory."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fundtrail").setLevel(logging.INFO)
    spark = get_session()
    try:
        with working_tables(spark):
            _output_result(options.run(spark, options), options)
    except (
        AnalysisException,
        ConcurrentWriteError,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as exc:
        raise SystemExit(f"fundtrail: {exc}") from exc


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.csv:
        export_csv(result_df, options.csv)
    elif options.parquet:
        result_df.write.parquet(options.parquet)
    else:
        result_df.show(options.rows, truncate=False)


def _register(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a fund into a store's registry, creating the store if needed."""
    edit = (
        0,
        options.etf_code,
        options.name,
        options.url,
        options.header_row,
        datetime.now(timezone.utc),
    )
    registry_df = HoldingsStore.create(spark, options.store).registry.apply(
        spark.createDataFrame([edit], FUND_EDITS)
    )
    return registry_df.filter(col("etf_code") == options.etf_code)


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import holdings history from Parquet or SQLite, creating the store if needed."""
    if options.sqlite:
        history_df = read_sqlite_holdings(spark, options.history)
    else:
        history_df = spark.read.schema(HOLDINGS).parquet(options.history)
    return append_snapshots(HoldingsStore.create(spark, options.store), history_df)


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest one date for the registered funds, from a landing directory or by downloading today's files."""
    loader = _build_ingest(spark, options)
    day = options.date or date.today()
    if options.landing:
        files_df = read_landing(spark, options.landing)
    elif options.date:
        raise ValueError("providers only offer today's file, so --date needs --landing")
    else:
        files_df = download_files(loader.funds_due(day, options.funds), day)
    outcomes_df = loader.daily(files_df, day, options.funds)
    return summarize(outcomes_df, options.funds) if options.summary else outcomes_df


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest every file in a landing directory, regardless of date."""
    return _build_ingest(spark, options, options.parts).backfill(
        read_landing(spark, options.landing)
    )


def _ingest_new_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally ingest files that have landed since the last run and report their outcomes."""
    loader = _build_ingest(spark, options)
    started_at = datetime.now(timezone.utc)
    files_df = stream_landing(spark, options.landing, options.files_per_batch)
    IngestStream(loader, f"{options.store}/follow").catch_up(files_df)
    missed_df = read_empty_and_hidden_files(spark, options.landing).join(
        loader.store.log.read(), "file_id", "left_anti"
    )
    if not missed_df.isEmpty():
        loader.backfill(missed_df)
    return loader.store.log.read().filter(col("logged_at") >= started_at).drop("run_id")


def _restate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Replace stored snapshots with later-arriving files and list all restatements to date."""
    store = HoldingsStore(spark, options.store)
    rules = CleaningRules(thousands=options.thousands)
    apply_restatements(
        store, read_landing(spark, options.landing), store.registry.read(), rules
    )
    return store.restatements.read().drop("first_id")


def _build_ingest(spark: SparkSession, options: Namespace, parts: int = 1) -> Ingest:
    store = HoldingsStore(spark, options.store)
    rules = CleaningRules(options.max_rows, options.thousands)
    return Ingest(store, store.registry.read(), rules, parts, options.quarantine)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fundtrail", description="Load, store and analyse bond fund holdings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, description: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        output_group = subparser.add_argument_group(
            "result"
        ).add_mutually_exclusive_group()
        output_group.add_argument(
            "--rows", type=int, default=50, help="show this many rows (default: 50)"
        )
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="write all rows to a new CSV folder"
        )
        output_group.add_argument(
            "--parquet", metavar="FOLDER", help="write all rows to a new Parquet folder"
        )
        return subparser

    def add_ingest_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_command(name, handler, handler.__doc__)
        subparser.add_argument("store")
        subparser.add_argument(
            "--max-rows",
            type=_int_or_none,
            help="keep at most this many per file (default: all)",
        )
        subparser.add_argument(
            "--thousands", action="store_true", help="read 1,250.00 as a number"
        )
        subparser.add_argument(
            "--quarantine",
            action="store_true",
            help="keep a copy of each failed file in the store",
        )
        return subparser

    register_parser = add_command("register", _register, _register.__doc__)
    for name in ("store", "etf_code", "url", "--name"):
        register_parser.add_argument(name)
    register_parser.add_argument(
        "--header-row",
        type=int,
        default=_DEFAULT_HEADER_ROW,
        help="from 0; blank lines aside",
    )

    import_parser = add_command("import", _import, _import.__doc__)
    import_parser.add_argument("store")
    import_parser.add_argument("history")
    import_parser.add_argument(
        "--sqlite", action="store_true", help="the history is a SQLite file"
    )

    ingest_parser = add_ingest_command("ingest", _ingest)
    ingest_parser.add_argument("--landing", metavar="FOLDER")
    ingest_parser.add_argument(
        "--date", type=as_date, help="YYYY-MM-DD (default: today)"
    )
    ingest_parser.add_argument(
        "--funds",
        nargs="*",
        metavar="CODE",
        help="only these (default: all registered)",
    )
    ingest_parser.add_argument(
        "--summary",
        action="store_true",
        help="give a row per status instead of per fund",
    )

    backfill_parser = add_ingest_command("backfill", _backfill)
    backfill_parser.add_argument("landing")
    backfill_parser.add_argument(
        "--parts", type=int, default=1, help="commit in this many parts"
    )

    follow_parser = add_ingest_command("follow", _ingest_new_files)
    follow_parser.add_argument("landing")
    follow_parser.add_argument("--files-per-batch", type=int)

    restate_parser = add_command("restate", _restate, _restate.__doc__)
    restate_parser.add_argument("store")
    restate_parser.add_argument("landing")
    restate_parser.add_argument(
        "--thousands", action="store_true", help="read 1,250.00 as a number"
    )

    for name, job in get_all_jobs().items():
        _add_job_options(add_command(name, _make_job_runner(job), job.__doc__), job)
    return parser


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _make_job_runner(job: Callable) -> Callable[[SparkSession, Namespace], DataFrame]:
    def run_job(spark: SparkSession, options: Namespace) -> DataFrame:
        return job(
            spark,
            options.data_dir,
            **{p.name: getattr(options, p.name) for p in _get_keyword_params(job)},
        )

    return run_job


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each of the job's keyword-only parameters."""
    kwargs_by_type = {
        int: {"type": int},
        int | None: {"type": _int_or_none},
        float: {"type": float},
        bool: {"action": BooleanOptionalAction},
        Sequence[str]: {"nargs": "*"},
        Sequence[str] | None: {"nargs": "*"},
    }
    parser.add_argument(
        "data_dir",
        help="a data folder; a store will do for jobs that read only the history",
    )
    for param in _get_keyword_params(job):
        required = param.default is param.empty
        default = None if required else param.default
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=default,
            required=required,
            help=None if default is None else f"(default: {default})",
            **kwargs_by_type.get(param.annotation, {}),
        )


def _int_or_none(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)
