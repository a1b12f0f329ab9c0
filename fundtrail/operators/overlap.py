"""Find funds whose current portfolios overlap by weight.

The *overlap* of two funds is the sum of the smaller weight for each bond that both hold with positive weight
in their latest snapshots. A weighted prefix filter keeps the results exact without generating every pair of
holders for widely held bonds:

Bonds are ranked by holder count; those with more than `max_tile_side` holders are hot keys (`crowded`). A
fund's *tail* contains its most widely held hot bonds, as long as their cumulative weight is below the threshold.
The rest is its *head* (the prefix). The ranking is global, so any pair that meets the threshold shares a bond in
both heads. Candidate pairs come from heads only, and tails are looked up for candidates that can still qualify.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from fundtrail.functions.numbers import round_float_noise, null_to_zero
from fundtrail.operators.ownership import deduplicate_bond_rows
from fundtrail.operators.snapshots import get_latest_rows
from fundtrail.scaling.components import find_connected_components, with_root
from fundtrail.scaling.joins import (
    pair_members,
    find_shared_items,
    tiled_join,
    with_suffix,
)
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.scaling.ordering import running_sum
from fundtrail.schema import POSITION_KEY
from fundtrail.session import max_tile_side

_A, _B = _PAIR = ["etf_code_a", "etf_code_b"]
# Tolerance on the pruning bounds, so rounding errors cannot drop a pair that is exactly at the threshold.
_EPSILON = 1e-6


class _Portfolios(NamedTuple):
    """Positions in bonds with multiple holders, their head subset, and per-fund tails (None without hot bonds)."""

    positions: DataFrame
    heads: DataFrame
    tails: DataFrame | None


def compute_fund_overlap(
    holdings: DataFrame, min_overlap_pct: float = 25.0
) -> DataFrame:
    """Find all pairs of funds that overlap by at least `min_overlap_pct`, with their `shared_bonds` count."""
    portfolios = _split_portfolios(holdings, min_overlap_pct)
    return _find_overlapping_pairs(
        pair_members(portfolios.heads, ["bond"], "etf_code"),
        portfolios,
        min_overlap_pct,
    )


def group_fund_families(
    holdings: DataFrame, min_overlap_pct: float = 50.0
) -> DataFrame:
    """Group funds into connected components of the overlap graph, using the smallest fund code as `family`."""
    roots = find_connected_components(
        _find_spanning_edges(holdings, min_overlap_pct), *_PAIR
    )
    members = with_root(
        holdings.select("etf_code").distinct(), roots, "etf_code", "family"
    )
    sizes = roots.groupBy(col("root").alias("family")).agg(count("*").alias("others"))
    return members.join(sizes, "family", "left").select(
        "etf_code", "family", (null_to_zero("others") + 1).alias("family_size")
    )


def _split_portfolios(holdings: DataFrame, threshold: float) -> _Portfolios:
    if threshold <= 0:
        raise ValueError("the least overlap must be positive")
    latest_positions = (
        deduplicate_bond_rows(get_latest_rows(holdings), "weight_pct")
        .filter(col("weight_pct") > 0)
        .select("etf_code", struct(*POSITION_KEY).alias("bond"), "weight_pct")
    )
    shared_bonds = (
        latest_positions.groupBy("bond")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_positions, metrics = materialize_and_measure(
        latest_positions.join(shared_bonds, "bond").withColumn(
            "crowded", col("holders") > max_tile_side(latest_positions.sparkSession)
        ),
        any_crowded=F.max("crowded"),
    )
    if not metrics["any_crowded"]:
        return _Portfolios(shared_positions, shared_positions, None)

    # Replace the bond key with a numeric rank, assigned in descending order of holder count.
    sorted_bonds = (
        shared_positions.select("bond", "holders")
        .distinct()
        .orderBy(desc("holders"), "bond")
    )
    ranks = materialize(
        sorted_bonds.select("bond", monotonically_increasing_id().alias("rank"))
    )
    positions = materialize(
        shared_positions.join(ranks, "bond").select(
            "etf_code", col("rank").alias("bond"), "weight_pct", "crowded"
        )
    )
    tails = materialize(
        running_sum(
            positions.filter("crowded"),
            ["etf_code"],
            ["bond"],
            col("weight_pct"),
            "weight_so_far",
        )
        .filter(col("weight_so_far") < threshold - _EPSILON)
        .groupBy("etf_code")
        .agg(
            F.max(
                struct(col("bond").alias("end"), col("weight_so_far").alias("weight"))
            ).alias("tail")
        )
    )
    in_tail = (col("bond") <= col("tail.end")).eqNullSafe(True)
    heads = materialize(
        positions.join(tails, "etf_code", "left").filter(~in_tail).drop("tail")
    )
    return _Portfolios(positions, heads, tails)


def _find_overlapping_pairs(
    head_matches: DataFrame, portfolios: _Portfolios, threshold: float
) -> DataFrame:
    """Sum the head and tail overlap of each candidate pair and keep the pairs that meet the threshold."""
    head_overlap = _aggregate_overlap(
        head_matches.withColumns({_A: least(*_PAIR), _B: greatest(*_PAIR)}), "a", "b"
    )
    if portfolios.tails is None:
        return _filter_by_threshold(head_overlap, threshold)

    # Any shared bond not matched in the heads is in the tail with the higher end rank.
    candidates = materialize(
        head_overlap.join(with_suffix(portfolios.tails, "a"), _A, "left")
        .join(with_suffix(portfolios.tails, "b"), _B, "left")
        .select(*head_overlap.columns, greatest("tail_a", "tail_b").alias("tail"))
        .filter(
            col("overlap_pct") + null_to_zero("tail.weight") >= threshold - _EPSILON
        )
    )
    hot_bond_matches = find_shared_items(
        candidates, portfolios.positions.filter("crowded"), "etf_code", ["bond"]
    )
    tail_overlap = _aggregate_overlap(
        hot_bond_matches.filter(col("bond") <= col("tail.end")), "small", "large"
    )
    totals = (
        candidates.drop("tail")
        .unionByName(tail_overlap)
        .groupBy(*_PAIR)
        .agg(
            F.sum("shared_bonds").alias("shared_bonds"),
            F.sum("overlap_pct").alias("overlap_pct"),
        )
    )
    return _filter_by_threshold(totals, threshold)


def _aggregate_overlap(matches: DataFrame, *suffixes: str) -> DataFrame:
    min_weight = least(*(f"weight_pct_{suffix}" for suffix in suffixes))
    return matches.groupBy(*_PAIR).agg(
        count("*").alias("shared_bonds"), F.sum(min_weight).alias("overlap_pct")
    )


def _filter_by_threshold(overlaps: DataFrame, threshold: float) -> DataFrame:
    return overlaps.withColumn("overlap_pct", round_float_noise("overlap_pct")).filter(
        col("overlap_pct") >= threshold
    )


def _find_spanning_edges(holdings: DataFrame, threshold: float) -> DataFrame:
    """Return edges that produce the same connected components as the full overlap graph.

    Thousands of near-duplicate portfolios overlap pairwise, but a star graph is enough to connect them. Each
    hot bond's holders are first compared only with its largest holder (the hub). Funds in the hub's component
    are then not paired with each other on that bond.
    """
    portfolios = _split_portfolios(holdings, threshold)
    heads = portfolios.heads
    if portfolios.tails is None:
        return _find_overlapping_pairs(
            pair_members(heads, ["bond"], "etf_code"), portfolios, threshold
        )

    largest_holder = F.max(struct("weight_pct", "etf_code"))["etf_code"]
    hubs = materialize(
        heads.filter("crowded").groupBy("bond").agg(largest_holder.alias("hub"))
    )
    spokes = (
        heads.join(hubs, "bond")
        .filter(col("etf_code") != col("hub"))
        .select("etf_code", "hub")
    )
    spoke_matches = find_shared_items(
        spokes.distinct().toDF(*_PAIR), portfolios.positions, "etf_code", ["bond"]
    )
    hub_components = find_connected_components(
        _filter_by_threshold(
            _aggregate_overlap(spoke_matches, "small", "large"), threshold
        ),
        *_PAIR,
    )

    labeled_heads = materialize(
        with_root(heads, hub_components, "etf_code", "family")
        .join(with_root(hubs, hub_components, "hub", "hub_family"), "bond", "left")
        .select(
            *heads.columns,
            "family",
            col("family").eqNullSafe(col("hub_family")).alias("with_hub"),
        )
    )
    unmatched_heads = with_suffix(labeled_heads.filter(~col("with_hub")), "a", ["bond"])
    cross_family_matches = tiled_join(
        unmatched_heads, with_suffix(labeled_heads, "b", ["bond"]), ["bond"], *_PAIR
    ).filter(
        (col("family_a") != col("family_b")) & (col("with_hub_b") | (col(_A) < col(_B)))
    )
    return (
        _find_overlapping_pairs(cross_family_matches, portfolios, threshold)
        .select(*_PAIR)
        .union(hub_components)
    )
