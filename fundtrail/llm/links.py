"""Aggregation of task-local links into link counts and connected components.

A task that finds n x n links emits only n rows, each with a node's link count and the minimum id in its local
component. Exact duplicates are linked through a single representative and are never paired with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fundtrail.functions.numbers import null_to_zero
from fundtrail.scaling.components import find_connected_components, with_root
from fundtrail.scaling.lineage import materialize

LINK_SUMMARY_SCHEMA = "id long, n_links long, reached long"


def summarize_links(nodes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate links per node. `left` and `right` are row indices into `nodes`, which has `id` and `copies`."""
    ids = nodes["id"].to_numpy()
    copies = nodes["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)

    id_order = np.argsort(ids)
    ranks = np.argsort(id_order)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "n_links": link_counts[has_links],
            "reached": ids[id_order][roots[ranks]][has_links],
        }
    )


def assign_components(
    items: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `items`. Each item has an `id`, and linkable items have a `digest`.

    `representatives` holds the minimum `id` and number of `copies` per digest. For the counts to be correct,
    `summaries` must cover each link between two representatives exactly once.
    """
    summaries = materialize(summaries)
    link_counts_df = summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    nodes_df = representatives.join(link_counts_df, "id", "left")
    components_df = materialize(
        with_root(
            nodes_df,
            find_connected_components(summaries, "id", "reached"),
            "id",
            "component_id",
        )
        .select(
            "digest",
            (null_to_zero("n_links") + col("copies") - 1).alias("n_links"),
            "component_id",
        )
        .filter(col("n_links") > 0)
    )
    return (
        items.join(components_df, "digest", "left")
        .withColumns(
            {
                "n_links": null_to_zero("n_links"),
                "component_id": coalesce("component_id", "id"),
            }
        )
        .drop("digest")
    )
