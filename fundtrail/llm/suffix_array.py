"""Distributed suffix array construction and repeat detection over many sequences.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): the rank of a prefix of 2n symbols is derived from
the ranks of its two halves. A rank is the number of smaller suffixes, so it stays valid once a suffix is resolved,
and fully resolved segments are excluded from later rounds. Each round operates on distinct rank pairs, so a symbol
or passage that occurs in most sequences does not cause skew.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from fundtrail.llm.offsets import bucket_by_hash, bucket_by_number, with_prefix_sum
from fundtrail.scaling.lineage import materialize, materialize_and_measure

# Sentinel rank for positions past the end of a suffix.
_END = -1
_INTERVAL_SCHEMA = (
    "rank long, head long, sequence long, position int, lcp int, length int"
)


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes sorted lexicographically under an arbitrary but fixed symbol order.

    - `suffixes`: `sequence`, `position`, `end`, `rank` and `head` (the rank of the first symbol alone).
      Equal suffixes share a rank.
    - `lcp`: for each `rank`, the length `lcp` of its longest common prefix with the next greater suffix.
    """

    suffixes: DataFrame
    lcp: DataFrame
    size: int


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from non-null `sequence` (long), `position` (int) and `symbol` columns.

    The input is read twice. A symbol that occurs only once cannot be part of a repeat, so it is dropped and
    terminates the preceding suffixes.
    """
    ranked, size = _rank_symbols(symbols)
    rounds, resolved, prefix_length = [], [], 1
    while True:
        paired = materialize(_pair_halves(ranked, prefix_length))
        groups, metrics = materialize_and_measure(
            _rank_pairs(paired, prefix_length, size), open=count_if("open")
        )
        rounds.append(groups)
        resolved.append(
            paired.filter(~col("needed")).withColumnRenamed("front", "rank")
        )
        ranked = (
            paired.filter("needed")
            .drop("open")
            .join(groups, ["front", "back"], "left")
            .withColumns(
                {
                    "rank": coalesce("rank", "front"),
                    "open": coalesce("open", lit(False)),
                }
            )
        )
        if not metrics["open"]:
            parts = (
                part.select("sequence", "position", "end", "head", "rank")
                for part in (*resolved, ranked)
            )
            return SuffixArray(
                materialize(reduce(DataFrame.union, parts)), _compute_lcp(rounds), size
            )
        prefix_length *= 2


def find_earlier_repeats(index: SuffixArray) -> DataFrame:
    """Return the `length` of the longest earlier match (longest previous factor) at each `sequence` and `position`.

    A match is earlier if it starts in a lower-numbered sequence, or at a lower position in the same sequence.
    Positions without a repeat are omitted.
    """
    location = struct("sequence", "position")
    first_occurrences = index.suffixes.groupBy("rank").agg(
        F.min("head").alias("head"), F.min(location).alias("first")
    )
    rows = first_occurrences.join(index.lcp, "rank").select(
        "rank", "head", "first.*", "lcp"
    )

    # Only intervals that cross a block boundary remain unresolved, with at most two suffixes per depth.
    blocks = rows.withColumn("block", bucket_by_number("rank", index.size)).groupBy(
        "block"
    )
    per_block = materialize(
        blocks.applyInArrow(
            lambda block: _close_intervals(block, False), _INTERVAL_SCHEMA
        )
    )
    is_unresolved = col("length").isNull()
    by_head = per_block.filter(is_unresolved).groupBy("head")
    cross_block = by_head.applyInArrow(
        lambda group: _close_intervals(group, True), _INTERVAL_SCHEMA
    )
    lengths = materialize(
        per_block.filter(~is_unresolved)
        .union(cross_block)
        .select("rank", location.alias("first"), "length")
    )

    length = when(location == col("first"), col("length")).otherwise(
        col("end") - col("position")
    )
    repeats = index.suffixes.join(lengths, "rank").select(
        "sequence", "position", length.alias("length")
    )
    return repeats.filter(col("length") > 0)


def _rank_symbols(symbols: DataFrame) -> tuple[DataFrame, int]:
    counts, metrics = materialize_and_measure(
        symbols.groupBy("symbol")
        .count()
        .filter(col("count") > 1)
        .withColumn("all", lit(0)),
        size=F.sum("count"),
    )
    size = metrics["size"] or 0
    symbol_ranks = with_prefix_sum(
        counts,
        ["all"],
        bucket_by_hash(xxhash64("symbol"), size),
        ["symbol"],
        col("count"),
        "head",
    )
    segment_id = col("position") - row_number().over(
        Window.partitionBy("sequence").orderBy("position")
    )
    ranked = (
        symbols.join(materialize(symbol_ranks.select("symbol", "head")), "symbol")
        .withColumn("stretch", segment_id)
        .withColumn(
            "end", F.max("position").over(Window.partitionBy("sequence", "stretch")) + 1
        )
        .withColumns({"rank": col("head"), "open": lit(True)})
    )
    return ranked, size


def _pair_halves(ranked: DataFrame, prefix_length: int) -> DataFrame:
    """Pair the rank of each suffix's first `prefix_length` symbols with the rank of the next `prefix_length`.

    `needed` flags segments that still contain an unresolved suffix.
    """
    segment_window = Window.partitionBy("sequence", "end")
    return ranked.select(
        "sequence",
        "position",
        "end",
        "head",
        "open",
        col("rank").alias("front"),
        lead("rank", prefix_length, _END)
        .over(segment_window.orderBy("position"))
        .alias("back"),
        F.max("open").over(segment_window).alias("needed"),
    )


def _rank_pairs(paired: DataFrame, prefix_length: int, size: int) -> DataFrame:
    """Split unresolved groups by second-half rank. A subgroup stays `open` while its suffixes could still differ."""
    has_more_symbols = F.max(col("end") - col("position")) > 2 * prefix_length
    pairs = (
        paired.filter("open")
        .groupBy("front", "back")
        .agg(
            count("*").alias("count"),
            ((count("*") > 1) & has_more_symbols).alias("open"),
        )
    )
    with_offsets = with_prefix_sum(
        pairs,
        ["front"],
        bucket_by_number("back", size),
        ["back"],
        col("count"),
        "before",
    )
    return with_offsets.select(
        "front", "back", (col("front") + col("before")).alias("rank"), "count", "open"
    )


def _compute_lcp(rounds: list[DataFrame]) -> DataFrame:
    """Compute each suffix's LCP with its successor, working backwards from the doubling round that resolved it.

    When two prefixes have equal first halves, add that length to the LCP and compare the second halves instead.
    """
    sides, pending = ("own", "next"), None
    for level, groups in reversed(list(enumerate(rounds))):
        newly_resolved = groups.filter(~col("open")).select(
            "rank",
            col("rank").alias("own"),
            (col("rank") + col("count")).alias("next"),
            lit(0).alias("lcp"),
        )
        pending = (
            newly_resolved if pending is None else pending.unionByName(newly_resolved)
        )
        for side in sides:
            halves = groups.select("rank", "front", "back").toDF(
                side, f"{side}_front", f"{side}_back"
            )
            pending = pending.join(halves, side, "left")
        fronts_match = col("own_front") == col("next_front")
        pending = pending.select(
            "rank",
            *(
                when(fronts_match, col(f"{s}_back"))
                .otherwise(coalesce(f"{s}_front", s))
                .alias(s)
                for s in sides
            ),
            (col("lcp") + when(fronts_match, 1 << level).otherwise(0)).alias("lcp"),
        )
    return pending.select("rank", "lcp")


def _close_intervals(rows: pa.Table, is_complete: bool) -> pa.Table:
    """Compute repeat lengths by traversing the LCP intervals in a suffix array range bottom-up.

    A suffix is resolved once the neighbour with which it shares the longest prefix starts earlier. That LCP becomes
    its `length`, and it is popped from the stack without affecting other results. Unless `is_complete` is set, the
    LCP of the first suffix with its predecessor is unknown and treated as unbounded.
    """
    rows = rows.sort_by("rank")
    locations = list(zip(rows["sequence"].to_pylist(), rows["position"].to_pylist()))
    lcp = rows["lcp"].to_pylist()
    lengths = [None] * len(rows)
    stack: list[int] = []
    for row in range(len(rows)):
        stack.append(row)
        while len(stack) > 1:
            left, right = stack[-2:]
            previous_lcp = (
                lcp[stack[-3]] if len(stack) > 2 else 0 if is_complete else np.inf
            )
            if locations[left] < locations[right] and lcp[left] >= lcp[right]:
                lengths[stack.pop()], lcp[left] = lcp[left], lcp[right]
            elif locations[right] < locations[left] and lcp[left] >= previous_lcp:
                lengths[stack.pop(-2)] = lcp[left]
            else:
                break
    suffixes = rows.select(["rank", "head", "sequence", "position"])
    return suffixes.append_column("lcp", pa.array(lcp, pa.int32())).append_column(
        "length", pa.array(lengths, pa.int32())
    )
