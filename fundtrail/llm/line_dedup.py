"""Corpus-wide deduplication of repeated runs of lines, keeping the first occurrence.

Each document is converted to a sequence of line ids (128-bit hashes). A suffix array over all sequences gives
the length of the longest previously seen run starting at each line. Only ids are indexed; the texts are
shuffled once, for the join with the runs to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtrail.llm.columns import WHITE_SPACE, bind_once, null_to_empty
from fundtrail.llm.settings import configure_for_text
from fundtrail.llm.suffix_array import build_suffix_array, find_earlier_repeats
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize, materialize_with_cleanup


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 1,
    min_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus; add `removed_runs` and `n_removed_lines`.

    Occurrences are ordered by document id, then line number, so the first occurrence of a line is always kept.
    Each repeated run is extended as far as possible and removed if it has at least `min_lines` lines and
    `min_chars` characters, which preserves a lone `}` or `Yes.`. Lines are split on line feeds and trimmed
    before comparison. Blank lines neither count toward nor interrupt a run, and are only removed inside one.
    `removed_runs` holds each run's zero-based `first_line` and `last_line` in the original text; runs may overlap.

    All rows are returned: null texts stay null, and fully duplicated texts become blank. Long texts are not
    truncated. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text are treated as one document and get the same result. Empty input produces empty output.
    """
    spark = configure_for_text(documents.sparkSession)
    join_keys = [col(id_column).alias("id"), xxhash64(text_column).alias("version")]
    hashed_df = documents.select(
        *join_keys, _non_blank_lines(text_column).alias("lines")
    )
    runs_df = materialize_with_cleanup(
        spark, lambda: _find_duplicate_runs(hashed_df, min_lines, min_chars)
    )

    text = col("row")[text_column]
    removed = col("removed")
    line_numbers = flatten(
        transform("runs", lambda run: sequence(run.first_line, run.last_line))
    )
    result = (
        col("row")
        .withField(
            text_column,
            when(size(removed) > 0, _remove_lines(text, removed)).otherwise(text),
        )
        .withField("removed_runs", col("runs"))
        .withField("n_removed_lines", size(removed).cast("long"))
    )
    return (
        join_null_safe(
            documents.select(*join_keys, struct("*").alias("row")),
            runs_df,
            ["id", "version"],
            "left",
        )
        .withColumn("runs", coalesce("runs", array()))
        .withColumn("removed", array_distinct(line_numbers))
        .select(result.alias("row"))
        .select("row.*")
    )


def _non_blank_lines(text_column: str) -> Column:
    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_id = struct(
            xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        )
        return struct(
            line_number.alias("number"),
            length(line).alias("chars"),
            line_id.alias("symbol"),
        )

    trimmed = transform(
        split(null_to_empty(text_column), "\n"),
        lambda line: btrim(line, lit(WHITE_SPACE)),
    )
    return F.filter(transform(trimmed, to_line_struct), lambda line: line.chars > 0)


def _find_duplicate_runs(
    hashed_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the `runs` to remove per `id` and `version`, omitting documents that have none."""
    # Assign increasing ids after sorting, so `sequence` serves as both a surrogate key and the document order.
    sequences_df = materialize(
        hashed_df.distinct()
        .orderBy(asc_nulls_last("id"), "version")
        .withColumn("sequence", monotonically_increasing_id())
    )
    symbols_df = sequences_df.select(
        "sequence", posexplode("lines.symbol").alias("position", "symbol")
    )
    run_end = col("position") + col("length")
    maximal_runs_df = (
        find_earlier_repeats(build_suffix_array(symbols_df))
        .withColumn(
            "covered",
            lag(run_end, 1, 0).over(Window.partitionBy("sequence").orderBy("position")),
        )
        .filter((run_end > col("covered")) & (col("length") >= min_lines))
        .groupBy("sequence")
        .agg(sort_array(collect_list(struct("position", "length"))).alias("repeats"))
    )

    def has_min_chars(run: Column) -> Column:
        lines = F.slice("lines", run.position + 1, run.length)
        return aggregate(lines, lit(0), lambda acc, line: acc + line.chars) >= min_chars

    def to_line_range(run: Column) -> Column:
        first = col("lines")[run.position]
        last = col("lines")[run.position + run.length - 1]
        return struct(first.number.alias("first_line"), last.number.alias("last_line"))

    return (
        maximal_runs_df.join(sequences_df, "sequence")
        .select(
            "id",
            "version",
            transform(F.filter("repeats", has_min_chars), to_line_range).alias("runs"),
        )
        .filter(size("runs") > 0)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(split(text, "\n"), join_remaining_lines)
