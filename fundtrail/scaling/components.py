"""Connected components using alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, a chain of n nodes converges in about log n passes, and a node's neighbours are only ever aggregated,
so high-degree nodes and giant components do not cause oversized tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from fundtrail.scaling.lineage import materialize_and_count, materialize_and_measure


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots themselves are excluded."""
    current_edges, num_unconverged = materialize_and_count(
        edges.select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
    while num_unconverged:
        current_edges, metrics = materialize_and_measure(
            _small_star(_large_star(current_edges)), moved=count_if("moved")
        )
        num_unconverged = metrics["moved"]
    return current_edges.select("node", "root")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add each node's root from `find_connected_components` as `output_col`. An unmatched node is its own root."""
    root_lookup = roots.select(
        col("node").alias(node_col), col("root").alias(output_col)
    )
    return df.join(root_lookup, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _find_min_neighbour(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return edges.join(_find_min_neighbour(edges, "root"), "root", "left").select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    needs_rewiring = col("root") != col("least")
    return (
        edges.join(_find_min_neighbour(edges, "node"), "node")
        .select(
            when(needs_rewiring, col("root")).otherwise(col("node")).alias("node"),
            col("least").alias("root"),
            (col("moved") | needs_rewiring).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
