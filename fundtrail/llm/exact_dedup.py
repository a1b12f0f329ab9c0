"""Exact deduplication by progressive refinement.

Texts are compared on increasingly expensive keys: length, prefix hash, then SHA-256. A row with a unique key at
any stage cannot be a duplicate, so only the remaining candidates are re-read and hashed in full.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fundtrail.llm.columns import WHITE_SPACE, null_to_empty
from fundtrail.llm.settings import configure_for_text
from fundtrail.scaling.id_filter import IdFilter
from fundtrail.scaling.lineage import materialize


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison: remove ASCII whitespace and return UTF-8 bytes. Null is treated as empty."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, null_to_empty(text)
    ).cast("binary")


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return sha2(remove_whitespace(text), 256)


def find_exact_duplicates(
    documents_df: DataFrame,
    prefix_bytes: int = 64,
    digest_all: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group identical texts, ignoring whitespace; return the id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    The digest is null for rows ruled out before full hashing, unless `digest_all` is set, which re-reads and
    hashes those too. No text is shuffled.

    The row with the most code points is kept, with ties broken by lowest id (nulls last). Null, empty and blank
    texts form one group. Texts of any length are compared in full: `prefix_bytes` only affects performance.
    Every input row is returned, including duplicate rows, and exactly one per group is marked `kept`. Other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = documents_df.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    candidate_ids = _find_candidate_ids(texts_df, prefix_bytes)
    digest = text_digest("text") if digest_all else lit(None)
    unique_df = candidate_ids.refused(texts_df).select(
        "id", col("id").alias("keep_id"), lit(1), lit(True), digest
    )
    return (
        _group_by_digest(candidate_ids.passed(texts_df))
        .union(unique_df)
        .withColumnRenamed("id", id_column)
    )


def drop_exact_duplicates(
    documents_df: DataFrame,
    prefix_bytes: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, with all their columns. Only duplicate candidates are shuffled.

    Ties on id and length are broken by the lowest hash of the original text, and any remaining ties are broken
    arbitrarily.
    """
    texts_df = documents_df.select(
        col(id_column).alias("id"),
        null_to_empty(text_column).alias("text"),
        struct("*").alias("row"),
    )
    candidate_ids = _find_candidate_ids(texts_df, prefix_bytes)
    best_row = min_by("row", struct(_dedup_sort_key(), xxhash64("text"))).alias("row")
    deduped_df = (
        candidate_ids.passed(texts_df).groupBy(text_digest("text")).agg(best_row)
    )
    return (
        candidate_ids.refused(texts_df)
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _find_candidate_ids(texts_df: DataFrame, prefix_bytes: int) -> IdFilter:
    """Find the ids of duplicate candidates: texts with the same normalized length and prefix hash as another."""
    configure_for_text(texts_df.sparkSession)
    signatures_df = materialize(
        texts_df.select("id", remove_whitespace("text").alias("content")).select(
            "id",
            length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_bytes)).alias("prefix"),
        )
    )
    candidates_df = _filter_duplicate_keys(
        _filter_duplicate_keys(signatures_df, "length"), "length", "prefix"
    )
    return IdFilter(materialize(candidates_df.select("id")), "id")


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    # Materialize first: Spark can split a skewed join key only if the other side is a table, not an aggregation.
    duplicate_keys_df = materialize(
        df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
    )
    return df.join(duplicate_keys_df, list(keys), "left_semi")


def _dedup_sort_key() -> Column:
    """Build the key that ranks duplicates: longest text first, then lowest id (nulls last). The first row is kept."""
    return struct(
        (-length("text")).alias("shortness"), col("id").isNull().alias("unnamed"), "id"
    )


def _group_by_digest(texts_df: DataFrame) -> DataFrame:
    # `serial` breaks ties between identical rows. It is materialized before comparison so task retries cannot change it.
    sort_key = _dedup_sort_key().withField("serial", col("serial"))
    numbered_df = texts_df.withColumn("serial", monotonically_increasing_id())
    hashed_df = materialize(
        numbered_df.select(
            unhex(text_digest("text")).alias("digest"), sort_key.alias("claim")
        )
    )
    groups_df = materialize(
        hashed_df.groupBy("digest").agg(
            F.min("claim").alias("best"), count("*").alias("group_size")
        )
    )
    return hashed_df.join(groups_df, "digest").select(
        "claim.id",
        col("best.id").alias("keep_id"),
        "group_size",
        (col("claim") == col("best")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
