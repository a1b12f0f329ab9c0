"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

An oversized node is split by a random hyperplane through the origin, and vectors close to the hyperplane go to
both children. Vectors are compared exactly within each leaf, and the links are merged into connected
components. The probability that a hyperplane separates two vectors depends only on their angle, so the number
of trees can be derived from the target recall, regardless of the data distribution.
"""

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fundtrail.functions.numbers import null_to_zero
from fundtrail.llm.links import LINK_SUMMARY_SCHEMA, assign_components, summarize_links
from fundtrail.llm.settings import configure_for_text
from fundtrail.scaling.lineage import (
    materialize,
    materialize_and_measure,
    materialize_with_cleanup,
)

# Each node picks its hyperplane from a shared pool, so one matrix multiplication covers all levels of a tree.
_NUM_HYPERPLANES = 512
# Spill margin on each side of a hyperplane, as a fraction of the distance between two vectors at the threshold.
_SPILL = 0.25
# Number of count-and-split passes, and the extra depth allowed beyond what balanced splits would need.
_PASSES = 3
_SPARE_DEPTH = 4
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for a forest that finds a pair with cosine similarity `threshold` with probability `recall`."""

    threshold: float
    recall: float
    leaf_size: int
    seed: int

    @property
    def margin(self) -> float:
        return _SPILL * math.sqrt(2 - 2 * self.threshold)

    def levels(self, size: Column) -> Column:
        """Return how many levels of balanced splits, including spill, reduce an oversized node to half `leaf_size`."""
        shrink_factor = 1 / NormalDist().cdf(self.margin)
        return when(
            size > self.leaf_size, ceil(log(shrink_factor, 2 * size / self.leaf_size))
        ).otherwise(0)

    def trees(self, depth: int) -> int:
        """Return the number of trees needed to reach the target recall even if every leaf is at `depth`."""
        normal, gap = NormalDist(), 2 * _SPILL
        # Fraction of the hyperplanes between two vectors that leave both outside the spill margin.
        no_spill_prob = (normal.pdf(gap) - gap * normal.cdf(-gap)) / normal.pdf(0)
        miss_prob = (
            1 - (1 - no_spill_prob * math.acos(self.threshold) / math.pi) ** depth
        )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    leaf_size: int = 512,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster vectors by linking same-label pairs whose double-precision cosine similarity is at least `threshold`.

    Returns one row per integer id with `n_links` (the number of directly linked vectors), `component_id` (the
    lowest id in its connected component) and `kept` (whether it has that id). There are no false positives. A
    pair exactly at the threshold is found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. A leaf that cannot be split down to `leaf_size` is still compared exhaustively, in
    tiles of that size.

    A row has no links if its id or label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows that share an id are one item,
    represented by one valid vector chosen by hash. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and leaf_size > 1):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and leaf_size above 1"
        )
    spark = configure_for_text(embeddings_df.sparkSession)
    df = embeddings_df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).alias("vector"),
        (col(label_column) if label_column else lit(0)).alias("label"),
    )
    clusters_df = materialize_with_cleanup(
        spark,
        lambda: _build_clusters(df, ForestConfig(threshold, recall, leaf_size, seed)),
    )
    is_kept = col("id").eqNullSafe(col("component_id"))
    return clusters_df.select(
        col("id").alias(id_column), "n_links", "component_id", is_kept.alias("kept")
    )


def _build_clusters(df: DataFrame, config: ForestConfig) -> DataFrame:
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & forall("vector", lambda x: F.abs(x) < math.inf)
        & exists("vector", lambda x: x != 0)
    )
    digest = array(*(xxhash64(lit(seed), "label", "vector") for seed in range(2)))
    df = df.withColumn("digest", when(is_valid, digest))
    items_df = materialize(df.groupBy("id").agg(F.max("digest").alias("digest")))
    representatives_df = materialize(
        items_df.dropna()
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    vectors_df = materialize(
        df.join(representatives_df, ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .select(
            "id", "copies", "vector", xxhash64("label", F.size("vector")).alias("root")
        )
    )
    return assign_components(
        items_df,
        representatives_df,
        _compare_in_leaves(vectors_df, _build_forest(vectors_df, config), config),
    )


def _build_forest(vectors_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return one row per leaf assignment, with the vector's `id`, the leaf's id (`node`) and the leaf's `size`."""
    balanced_depth = (
        vectors_df.groupBy("root")
        .count()
        .agg(F.max(config.levels(col("count"))))
        .first()[0]
    )
    max_depth = balanced_depth + _SPARE_DEPTH if balanced_depth else 0
    roots = array(
        *(xxhash64("root", lit(tree)) for tree in range(config.trees(max_depth)))
    )
    assignments_df = vectors_df.select(
        "id", explode(roots).alias("node"), lit(0).alias("depth")
    )

    leaf_dfs = []
    for passes_left in reversed(range(_PASSES + 1)):
        levels = (
            least(config.levels(col("size")), max_depth - col("depth"))
            if passes_left
            else lit(0)
        )
        nodes_df, metrics = materialize_and_measure(
            assignments_df.groupBy("node", "depth")
            .agg(count("*").alias("size"))
            .withColumn("levels", levels),
            levels=F.max("levels"),
        )
        with_sizes_df = assignments_df.drop("depth").join(nodes_df, "node")
        leaf_dfs.append(
            with_sizes_df.filter(col("levels") == 0).select("id", "node", "size")
        )
        if not metrics["levels"]:
            break
        splits = collect_list(struct("node", "depth", "levels")).alias("splits")
        to_split_df = (
            with_sizes_df.filter(col("levels") > 0)
            .groupBy("id")
            .agg(splits)
            .join(vectors_df, "id")
        )
        assignments_df = materialize(
            to_split_df.select("id", "vector", "splits").mapInArrow(
                lambda batches: (
                    _route_to_children(chunk, config)
                    for batch in batches
                    for chunk in _split_by_length(batch)
                ),
                "id long, node long, depth long",
            )
        )
    return reduce(DataFrame.union, leaf_dfs)


def _split_by_length(
    batch: pa.RecordBatch, max_rows: int = 2048
) -> list[pa.RecordBatch]:
    lengths = pc.list_value_length(batch["vector"])
    length_groups = [
        batch.filter(pc.equal(lengths, length)) for length in pc.unique(lengths)
    ]
    return [
        group.slice(start, max_rows)
        for group in length_groups
        for start in range(0, len(group), max_rows)
    ]


def _route_to_children(batch: pa.RecordBatch, config: ForestConfig) -> pa.RecordBatch:
    """Route vectors to the descendants of the nodes being split. A node's id determines its hyperplane and child ids."""
    unit_vectors = _normalize_vectors(batch)
    projections = unit_vectors @ np.random.default_rng(config.seed).standard_normal(
        (unit_vectors.shape[1], _NUM_HYPERPLANES)
    )
    row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["splits"]).to_numpy()
    )
    nodes, depths, levels = (
        field.to_numpy().astype(np.int64)
        for field in batch["splits"].flatten().flatten()
    )
    split_idx = np.arange(len(nodes))
    for level in range(levels.max()):
        node_hashes = (nodes ^ (nodes >> 29)) * _HASH_MULTIPLIER
        projection = projections[
            row_idx[split_idx], (node_hashes >> 32) % _NUM_HYPERPLANES
        ]
        done = levels[split_idx] <= level
        below = ~done & (projection < config.margin)
        above = ~done & (projection >= -config.margin)
        nodes = np.concatenate(
            [nodes[done], node_hashes[below] + 1, node_hashes[above] + 2]
        )
        split_idx = np.concatenate(
            [split_idx[done], split_idx[below], split_idx[above]]
        )
    ids = batch["id"].to_numpy()[row_idx[split_idx]]
    return pa.record_batch(
        {"id": ids, "node": nodes, "depth": (depths + levels)[split_idx]}
    )


def _compare_in_leaves(
    vectors_df: DataFrame, leaves_df: DataFrame, config: ForestConfig
) -> DataFrame:
    """Compare vectors within each leaf, processing each pair of stripes (hash buckets) as a separate tile.

    Leaves are ranked by descending size, and a pair of vectors is counted only in the first leaf that contains both.
    """
    ranked_leaves = sort_array(
        collect_list(struct("size", "node", "stripe", "partners")), asc=False
    )
    tiles = (
        vectors_df.join(
            _assign_stripes(leaves_df, config.leaf_size)
            .groupBy("id")
            .agg(ranked_leaves.alias("homes")),
            "id",
        )
        .select("*", posexplode("homes").alias("place", "home"))
        .select(
            "id",
            "copies",
            "vector",
            "home.*",
            F.slice("homes.node", 1, col("place")).alias("earlier"),
        )
        .filter(col("partners") > 0)
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("stripe", "partner"), "high": greatest("stripe", "partner")}
        )
        .drop("size", "partners", "partner")
        .groupBy("node", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, config.threshold), LINK_SUMMARY_SCHEMA
    )


def _assign_stripes(leaves_df: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each leaf member a hash bucket (`stripe`) and the number of leading stripes to compare with (`partners`).

    A dense cluster produces an oversized leaf in every tree. Members with the same largest leaf are already
    compared there, so in any other leaf the biggest such group goes into the trailing stripes, which are not
    compared among themselves.
    """
    largest_leaf = F.max(struct("size", "node")).over(Window.partitionBy("id"))["node"]
    members_df = materialize(
        leaves_df.filter(col("size") > 1).withColumn("largest", largest_leaf)
    )
    largest_groups_df = materialize(
        members_df.filter((col("size") > leaf_size) & (col("largest") != col("node")))
        .groupBy("node", "largest")
        .count()
        .groupBy("node")
        .agg(F.max(struct("count", "largest")).alias("party"))
    )
    in_group = col("largest") == col("party.largest")
    group_size = null_to_zero("party.count")
    num_leading = ceil((col("size") - group_size) / leaf_size)
    num_trailing = ceil(group_size / leaf_size)
    id_hash = xxhash64("id")
    return members_df.join(largest_groups_df, "node", "left").withColumns(
        {
            "stripe": when(
                in_group, num_leading + pmod(id_hash, num_trailing)
            ).otherwise(pmod(id_hash, num_leading)),
            "partners": when(in_group, num_leading).otherwise(
                num_leading + num_trailing
            ),
        }
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _normalize_vectors(tile)
    stripes = tile["stripe"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    row_idx = np.flatnonzero(stripes == low)
    col_idx = np.flatnonzero(stripes == high)
    is_similar = unit_vectors[row_idx] @ unit_vectors[col_idx].T >= threshold
    if low == high:
        is_similar = np.triu(is_similar, 1)
    if is_similar.any():
        membership = _earlier_leaf_membership(tile)
        is_similar &= membership[row_idx] @ membership[col_idx].T == 0
    left, right = np.nonzero(is_similar)
    return summarize_links(tile, row_idx[left], col_idx[right])


def _earlier_leaf_membership(tile: pa.Table) -> np.ndarray:
    """Build a row-by-leaf indicator matrix for the higher-ranked leaves shared by two or more of the tile's rows."""
    row_idx = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["earlier"]).to_numpy()
    )
    _, leaf_idx, counts = np.unique(
        pc.list_flatten(tile["earlier"]).to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = counts > 1
    membership = np.zeros((len(tile), is_shared.sum()), np.float32)
    membership[
        row_idx[is_shared[leaf_idx]],
        (np.cumsum(is_shared) - 1)[leaf_idx[is_shared[leaf_idx]]],
    ] = 1
    return membership


def _normalize_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
