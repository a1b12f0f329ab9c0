"""Restate stored snapshots from redelivered provider files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from fundtrail.functions.numbers import round_float_noise, null_to_zero
from fundtrail.operators.cleaning import (
    STANDARD,
    CleaningRules,
    conform_schema,
    is_kept,
    materialize_cleaned_files,
)
from fundtrail.operators.loading import check_unique_key
from fundtrail.operators.snapshots import (
    filter_by_dates,
    collect_pull_dates,
    join_snapshot_rows,
)
from fundtrail.scaling.id_filter import IdFilter
from fundtrail.scaling.lineage import materialize, materialize_and_count, working_tables
from fundtrail.schema import SNAPSHOT_KEY, VALUE_COLUMNS
from fundtrail.sources.provider_files import FILE_KEY
from fundtrail.sources.store import HoldingsStore


def apply_restatements(
    store: HoldingsStore,
    files: DataFrame,
    funds: DataFrame,
    rules: CleaningRules = STANDARD,
) -> None:
    """Replace each snapshot with the latest valid file that landed after it was stored, if their contents differ.

    A file is valid if it is non-empty and has no duplicate keys after cleaning. The new rows, the old rows in
    `store.superseded` and the audit record are committed atomically. The operation is idempotent and never
    adds or removes snapshots.
    """
    with working_tables(store.spark):
        commit_number = store.next_number()
        holdings = store.read()
        incoming_rows = _read_latest_valid_files(files, funds, holdings, rules)
        stored_rows = join_snapshot_rows(
            holdings, incoming_rows.select(*FILE_KEY).distinct()
        )
        changed_files, num_changed = materialize_and_count(
            _find_changed_files(stored_rows, incoming_rows)
        )
        if not num_changed:
            return
        corrected_rows = store.stamp(
            incoming_rows.join(changed_files, FILE_KEY, "left_semi"), commit_number
        )
        store.publish(
            commit_number,
            *store.corrections.stage_append(
                corrected_rows, commit_number, arranged=True
            ),
            *store.superseded.stage_append(
                stored_rows.join(changed_files, FILE_KEY, "left_semi"), commit_number
            ),
            *store.restatements.stage_append(
                changed_files.withColumn(
                    "first_id", lit(store.first_id(commit_number))
                ),
                commit_number,
            ),
        )


def summarize_restatements(store: HoldingsStore) -> DataFrame:
    """Return each snapshot's row count, total weight, latest restatement file and superseded row count."""
    totals = (
        store.read()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("num_rows"),
            round_float_noise(F.sum("weight_pct")).alias("total_weight"),
        )
    )
    return totals.join(store.restatements.read(), SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        "file_id",
        null_to_zero("superseded_rows").alias("superseded_rows"),
        "num_rows",
        "total_weight",
    )


def _read_latest_valid_files(
    files: DataFrame, funds: DataFrame, holdings: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return cleaned rows from each snapshot's latest valid file, parsing only files that landed after it was stored."""
    stored_snapshots = (
        filter_by_dates(holdings, collect_pull_dates(files))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max("created_at").alias("stored_at"))
    )
    file_metadata = files.select(*FILE_KEY, "landed_at").distinct()
    newer_files = materialize(
        file_metadata.join(stored_snapshots, SNAPSHOT_KEY).filter(
            "landed_at > stored_at"
        )
    )
    files_to_parse = IdFilter(newer_files, "file_id").passed(
        filter_by_dates(files, collect_pull_dates(newer_files))
    )
    cleaned_rows = conform_schema(
        materialize_cleaned_files(files_to_parse, funds, rules).filter(is_kept()),
        FILE_KEY,
    )
    valid_files = newer_files.join(
        check_unique_key(cleaned_rows, per=["file_id"]).filter("duplicate_keys = 0"),
        "file_id",
    )
    latest_files = valid_files.groupBy(*SNAPSHOT_KEY).agg(
        F.max(struct("landed_at", "file_id"))["file_id"].alias("file_id")
    )
    return cleaned_rows.join(materialize(latest_files), FILE_KEY, "left_semi")


def _find_changed_files(stored_rows: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Return files whose rows differ from the stored snapshot (compared as multisets), with the stored row count."""
    columns = [*FILE_KEY, *VALUE_COLUMNS]
    combined = stored_rows.select(*columns, lit(True).alias("stored")).union(
        incoming_rows.select(*columns, lit(False))
    )
    return (
        combined.groupBy(*columns)
        .agg(
            count_if("stored").alias("stored"),
            count_if(~col("stored")).alias("offered"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("stored").alias("superseded_rows"),
            F.max(col("stored") != col("offered")).alias("differs"),
        )
        .filter("differs")
    )
