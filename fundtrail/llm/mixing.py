"""Weighted source mixing using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Sources are assigned to slots by mapping a
golden-ratio sequence through the cumulative weights, so every range of slots stays close to the target
proportions. Each source's documents are randomly ordered and packed into fixed-size blocks, and its n-th slot
gets its n-th block. Planning shuffles only ids and sizes; texts are joined to the plan at the end.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtrail.llm.columns import NON_SPACE, SPACE, bind_once, words
from fundtrail.llm.offsets import bucket_by_hash, bucket_by_number, with_prefix_sum
from fundtrail.llm.settings import configure_for_text
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize_and_count, materialize_and_measure
from fundtrail.scaling.ordering import running_sum
from fundtrail.session import max_group_rows, shuffle_partitions

_DOCUMENT_KEY_COLUMNS = ["doc_id", "doc_key"]
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. `doc_key` distinguishes different documents that share an id.

    - `sizes`: one row per document, with `doc_id`, `doc_key`, `source` and `size` in words.
    - `sources`: one row per `source`, with its `weight`, and its `source_size` and `target` in words.
    - `pieces`: each row places `n_words` words of a document, starting at `first_word`, at word `offset` of
      `slot`, for one `epoch` of its `source`. All indices are zero-based.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `documents` (`doc_id`, `source`, `text`).

    `weights` has `source` and `weight` columns. Duplicate entries are summed, and sources without a positive
    weight are excluded. Each source is capped at `max_epochs` epochs. Any shortfall is redistributed to the other
    sources by weight, and the mix is shorter if all are exhausted. Each source's target is rounded to the nearest
    word, so its last block may be partial and may end mid-document.

    Null sources and ids are treated as ordinary values. Null or blank texts have no words and are never sampled;
    long texts span multiple blocks. Rows are deduplicated by id, source and text, and other columns are ignored.
    Empty input produces an empty plan. The plan is deterministic for a given input and `seed`.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be at least 1"
        )
    configure_for_text(documents.sparkSession)
    word_count = size(words("text")).cast("long")
    sizes, n_documents = materialize_and_count(
        documents.select(
            "doc_id", _document_key(), "source", word_count.alias("size")
        ).distinct()
    )
    sources = _compute_source_targets(sizes, weights, share, max_epochs)
    quotas, totals = materialize_and_measure(
        _assign_cell_ranges(sources, block_words),
        sources=count("*"),
        slots=F.sum("blocks"),
    )
    schedule = _schedule_slots(quotas, totals["sources"], totals["slots"] or 0)
    pieces = _pack_blocks(sizes, quotas, n_documents, block_words, seed).join(
        schedule, ["first_cell", "block"]
    )
    return MixPlan(
        sizes,
        sources,
        pieces.select(
            "slot",
            "offset",
            "source",
            "epoch",
            *_DOCUMENT_KEY_COLUMNS,
            "first_word",
            "n_words",
        ),
    )


def summarize_mix(plan: MixPlan) -> DataFrame:
    """Return each document's `size`, sampled word count (`taken`), `first_slot`, and source size and `target`."""
    usage_df = plan.pieces.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    doc_stats_df = join_null_safe(plan.sizes, plan.sources, ["source"])
    return join_null_safe(doc_stats_df, usage_df, _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        "first_slot",
    )


def mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled document and epoch, truncating the text where the source's quota is reached."""
    epoch_sizes_df = (
        plan.pieces.groupBy(*_DOCUMENT_KEY_COLUMNS, "epoch")
        .agg(F.sum("n_words").cast("int").alias("n_words"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(collect_list("n_words").alias("passes"))
    )
    sampled_df = _join_documents_to_plan(
        documents, join_null_safe(epoch_sizes_df, plan.sizes, _DOCUMENT_KEY_COLUMNS)
    )
    words_with_spacing = split("row.text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = array_join(F.slice(words_with_spacing, 1, col("n_words")), "")
    text = when(col("n_words") < col("size"), truncated_text).otherwise(col("row.text"))
    return (
        sampled_df.select("row", "size", explode("passes").alias("n_words"))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def mixed_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as training blocks: one row per `slot`, with its `source` and `words`."""
    piece = struct("slot", "source", "offset", "first_word", "n_words")
    doc_pieces_df = plan.pieces.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_list(piece).alias("pieces")
    )

    def slice_pieces(all_words: Column) -> Column:
        return transform(
            "pieces",
            lambda p: p.withField(
                "words", F.slice(all_words, p.first_word + 1, p.n_words)
            ),
        )

    sorted_pieces = sort_array(collect_list(struct("offset", "words")))
    return (
        _join_documents_to_plan(documents, doc_pieces_df)
        .select(inline(bind_once(words("row.text"), slice_pieces)))
        .groupBy("slot", "source")
        .agg(flatten(sorted_pieces["words"]).alias("words"))
    )


def golden_stride(n_slots: int) -> int:
    """Return a stride near 0.618 * `n_slots` that is coprime to `n_slots`, so it visits each cell exactly once.

    Smaller terms in the continued fraction of stride / n_slots give more evenly spaced points; for the golden
    ratio they are all 1. The nearby candidate with the smallest sum of terms is selected.
    """

    def sum_partial_quotients(stride: int) -> int:
        dividend, total = n_slots, 0
        while stride:
            total += dividend // stride
            dividend, stride = stride, dividend % stride
        return total

    ideal_stride = round(n_slots * _GOLDEN_SECTION)
    candidates = (
        stride
        for stride in range(max(1, ideal_stride - 64), ideal_stride + 65)
        if math.gcd(stride, n_slots) == 1
    )
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _document_key() -> Column:
    return xxhash64("doc_id", col("source").isNull(), "source", "text").alias("doc_key")


def _join_documents_to_plan(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    keyed_df = documents.select("doc_id", _document_key(), struct("*").alias("row"))
    return join_null_safe(keyed_df, plan_df, _DOCUMENT_KEY_COLUMNS).dropDuplicates(
        _DOCUMENT_KEY_COLUMNS
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words to sources in proportion to weight, capped at each source's capacity (water-filling).

    Sources are sorted by capacity / weight. Each yields a candidate words-per-weight rate, assuming earlier sources
    are exhausted and the rest share the remaining words. The maximum is the rate that redistribution converges to.
    """
    weighted_df, totals = materialize_and_measure(
        join_null_safe(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy("source").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            ["source"],
            "left",
        ).withColumns({"weight": greatest("weight", lit(0.0)), "all": lit(0)}),
        sources=count("*"),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    order_by = [capacity / weight, "source"]
    fits_in_task = totals["sources"] <= max_group_rows(sizes.sparkSession)
    cumulative_df = running_sum(
        weighted_df.filter(weight > 0),
        ["all"],
        order_by,
        capacity,
        "capacity_so_far",
        fits_in_task,
    )
    cumulative_df = running_sum(
        cumulative_df, ["all"], order_by, weight, "weight_so_far", fits_in_task
    )
    remaining_words = share * (totals["words"] or 0) - (
        col("capacity_so_far") - capacity
    )
    remaining_weight = (
        greatest(lit(totals["weight"]) - col("weight_so_far"), lit(0.0)) + weight
    )
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return weighted_df.select(
        "source",
        "weight",
        "source_size",
        least(weight * words_per_weight, capacity).alias("target"),
    )


def _assign_cell_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a contiguous range of cells, one per block. `first_cell` is its key in later steps."""
    quotas = (
        sources.select(
            "source", "source_size", F.round("target").cast("long").alias("quota")
        )
        .filter(col("quota") > 0)
        .withColumns({"blocks": ceil(col("quota") / block_words), "all": lit(0)})
    )
    cumulative_df = running_sum(quotas, ["all"], ["source"], col("blocks"), "end_cell")
    return cumulative_df.withColumn("first_cell", col("end_cell") - col("blocks")).drop(
        "all"
    )


def _schedule_slots(quotas: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Assign each `slot` to the source whose cell range contains its point, and rank the slots per source."""
    spark = quotas.sparkSession
    point = pmod(
        col("slot").cast("decimal(19, 0)") * golden_stride(n_slots), lit(n_slots)
    ).cast("long")
    # Bin cells into equal-width spans to turn the range join into a balanced equi-join of linear size.
    span_width = n_slots // (n_sources + 16 * shuffle_partitions(spark)) + 1
    points_df = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("span", _int_div("point", span_width))
    )
    spans = sequence(
        _int_div("first_cell", span_width), _int_div("end_cell - 1", span_width)
    )
    assigned_df = (
        points_df.join(
            quotas.select("first_cell", "end_cell", explode(spans).alias("span")),
            "span",
        )
        .filter((col("first_cell") <= col("point")) & (col("point") < col("end_cell")))
        .select("slot", "first_cell")
    )
    return with_prefix_sum(
        assigned_df,
        ["first_cell"],
        bucket_by_number("slot", n_slots),
        ["slot"],
        lit(1),
        "block",
    )


def _pack_blocks(
    sizes: DataFrame, quotas: DataFrame, n_documents: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents in a new random order per epoch and split them at block boundaries."""
    epochs = sequence(lit(0), _int_div("quota - 1", "source_size").cast("int"))
    doc_epochs_df = (
        join_null_safe(sizes.filter(col("size") > 0), quotas, ["source"])
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_key"))
    )
    bucket = bucket_by_hash("draw", n_documents)
    offsets_df = with_prefix_sum(
        doc_epochs_df,
        ["first_cell", "epoch"],
        bucket,
        ["draw", *_DOCUMENT_KEY_COLUMNS],
        col("size"),
        "before",
    )
    block_start = col("block") * block_words
    start = greatest("start", block_start)
    end = least("end", block_start + block_words)
    return (
        offsets_df.withColumn(
            "start", col("epoch") * col("source_size") + col("before")
        )
        .filter(col("start") < col("quota"))
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                sequence(
                    _int_div("start", block_words), _int_div("end - 1", block_words)
                )
            ),
        )
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - col("start"),
                "n_words": end - start,
            }
        )
    )


def _int_div(dividend: str, divisor: int | str) -> Column:
    return expr(f"({dividend}) div {divisor}")
