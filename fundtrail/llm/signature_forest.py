"""Distributed set similarity join: partition sets into bounded signature trees, then traverse candidate tree pairs."""

import math
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    log2,
    mode,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fundtrail.llm.links import LINK_SUMMARY_SCHEMA, summarize_links
from fundtrail.llm.signature_tree import meets_jaccard_threshold, find_similar_pairs
from fundtrail.scaling.components import find_connected_components, with_root
from fundtrail.scaling.joins import tiled_join, with_suffix
from fundtrail.scaling.lineage import materialize
from fundtrail.session import max_tile_side

# Shingles per unit of tree capacity. Larger sets count as multiple units.
_ORDINARY_SIZE = 2048


class SignatureForest:
    """Finds similarity links among distinct `sets`, given as rows of `id`, `size`, `copies` and `shingles`.

    `leads` is the prefix-filter index. For each `id` and `size`, it lists every `shingle` that could be the rarest
    one shared with a matching set, with the overlap upper bound (`reach`) and the shingle's frequency `level`.

    Sets are grouped into trees by a blocking key, `kind`. The key does not affect which links are found, but a good
    one reduces the number of candidate root pairs. Near-duplicates differ in their rarest shingles and agree on the
    rest, so the key is based on the first shingle at the highest frequency level in a set's prefix.
    """

    def __init__(self, sets: DataFrame, leads: DataFrame, threshold: Fraction):
        self._sets = sets
        self._leads = leads
        self._threshold = threshold
        self._tree_size = max_tile_side(sets.sparkSession)
        self._kinds = materialize(
            leads.groupBy("id", "size")
            .agg(F.max(struct("level", "shingle")).alias("lead"))
            .select(
                "id",
                "lead",
                xxhash64("lead.shingle", floor(log2("size"))).alias("kind"),
                ceil(col("size") / _ORDINARY_SIZE).alias("room"),
            )
        )

    def all_links(self) -> DataFrame:
        """Return link summaries that count every link exactly once."""
        forest = self._plant(self._kinds)
        root_bits = materialize(self._root_bits(forest))
        return self._traverse(
            forest,
            self._root_pairs(root_bits, root_bits).union(_self_join_trees(forest)),
        )

    def connecting_links(self) -> DataFrame:
        """Return summaries of enough links to preserve the connected components.

        This avoids all-pairs comparison in dense clusters. Each large component found by an initial linear pass is
        reassigned to its own trees, which need not be compared with each other. All other tree pairs are processed
        as usual.
        """
        dense_sets = self._kinds.filter(col("lead.level") > math.log2(self._tree_size))
        if dense_sets.isEmpty():
            return self.all_links()
        hub_links = materialize(self._links_with_hubs(dense_sets))
        members = with_root(
            dense_sets.select("id"),
            find_connected_components(hub_links, "id", "reached"),
            "id",
            "component",
        )
        large_components = materialize(
            members.groupBy("component").count().filter(col("count") > self._tree_size)
        )
        keyed_sets = self._kinds.join(
            members.join(large_components, "component", "left_semi"), "id", "left"
        )
        forest = self._plant(
            keyed_sets.withColumn("kind", coalesce("component", "kind"))
        )

        # For each bit, find the component with the most roots and avoid joining those roots to each other.
        root_bits = materialize(self._root_bits(forest, "component"))
        dominant = materialize(
            root_bits.dropna()
            .groupBy("shingle")
            .agg(mode("component").alias("foremost"))
        )
        root_bits = materialize(root_bits.join(dominant, "shingle", "left"))
        is_dominant = (col("component") == col("foremost")).eqNullSafe(True)
        is_cross_component = ~(col("component_a") == col("component_b")).eqNullSafe(
            True
        )
        pairs = (
            self._root_pairs(
                root_bits.filter(~is_dominant), root_bits, is_cross_component
            )
            .union(
                self._root_pairs(
                    root_bits.filter(is_dominant),
                    root_bits.filter(~is_dominant),
                    is_cross_component,
                )
            )
            .union(_self_join_trees(forest.filter(col("component").isNull())))
        )
        return hub_links.union(self._traverse(forest, pairs))

    def _links_with_hubs(self, dense_sets: DataFrame) -> DataFrame:
        """Compare each tree with a single hub tree.

        The hub is the first tree of the block with the most sets whose prefix contains this tree's blocking shingle.
        """
        forest = self._plant(dense_sets)
        hubs = (
            self._leads.join(dense_sets, "id")
            .groupBy("shingle", "kind")
            .count()
            .groupBy("shingle")
            .agg(_tree_id(F.max(struct("count", "kind"))["kind"], lit(0)).alias("hub"))
        )
        hub_pairs = (
            forest.select("tree", "lead.shingle")
            .distinct()
            .join(materialize(hubs), "shingle")
        )
        return self._traverse(
            forest,
            hub_pairs.select(array_distinct(array("tree", "hub")).alias("trees")),
        )

    def _plant(self, keyed_sets: DataFrame) -> DataFrame:
        """Assign each set to a `tree`, hash-partitioning blocks that are too large for a single tree."""
        num_trees = ceil(F.sum("room") / self._tree_size).alias("needed")
        oversized = materialize(
            keyed_sets.groupBy("kind").agg(num_trees).filter(col("needed") > 1)
        )
        salt = pmod(xxhash64("id"), coalesce("needed", lit(1)))
        return materialize(
            keyed_sets.join(oversized, "kind", "left").withColumn(
                "tree", _tree_id(col("kind"), salt)
            )
        )

    def _root_bits(self, forest: DataFrame, *tree_columns: str) -> DataFrame:
        """Return sparse root bitmaps: one row per set bit, with its maximum overlap bound and minimum set size."""
        return (
            self._leads.join(forest, "id")
            .groupBy("tree", "shingle", *tree_columns)
            .agg(F.max("reach").alias("reach"), F.min("size").alias("least"))
        )

    def _root_pairs(
        self, smaller: DataFrame, larger: DataFrame, condition: Column | bool = True
    ) -> DataFrame:
        """Return root pairs, as `trees`, that share a bit where a set in `smaller` could match one in `larger`."""
        # The smaller set needs at least the overlap required of two sets of its own size, so its prefix is shorter.
        smaller = smaller.filter(
            meets_jaccard_threshold(
                col("reach"), col("least"), col("least"), self._threshold
            )
        )
        is_candidate = meets_jaccard_threshold(
            least("reach_a", "reach_b"), col("least_a"), col("least_b"), self._threshold
        )
        join_key = ["shingle"]
        return (
            tiled_join(
                with_suffix(smaller, "a", join_key),
                with_suffix(larger, "b", join_key),
                join_key,
                "tree_a",
                "tree_b",
            )
            .filter((col("tree_a") != col("tree_b")) & is_candidate & condition)
            .select(sort_array(array("tree_a", "tree_b")).alias("trees"))
        )

    def _traverse(self, forest: DataFrame, root_pairs: DataFrame) -> DataFrame:
        threshold = self._threshold

        def compare_trees(members: pa.Table) -> pa.Table:
            members = members.sort_by([("side", "ascending"), ("size", "ascending")])
            first_tree_size = int((members["side"].to_numpy() == 0).sum())
            tokens = pc.list_flatten(members["shingles"]).to_numpy()
            return summarize_links(
                members,
                *find_similar_pairs(
                    tokens, members["size"].to_numpy(), first_tree_size, threshold
                )
            )

        # Join the sets last, by id, so that replicating a hot tree is spread across its members to avoid skew.
        pair_sides = materialize(root_pairs.distinct()).select(
            "trees", posexplode("trees").alias("side", "tree")
        )
        members = (
            forest.select("id", "tree").join(pair_sides, "tree").join(self._sets, "id")
        )
        return members.groupBy("trees").applyInArrow(compare_trees, LINK_SUMMARY_SCHEMA)


def _tree_id(blocking_key: Column, salt: Column) -> Column:
    return xxhash64(blocking_key, salt.cast("long"))


def _self_join_trees(forest: DataFrame) -> DataFrame:
    """Return a single-element `trees` array for each tree with multiple sets, so it is compared with itself."""
    return (
        forest.groupBy("tree")
        .count()
        .filter(col("count") > 1)
        .select(array("tree").alias("trees"))
    )
