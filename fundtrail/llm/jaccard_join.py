"""Exact Jaccard similarity self-join over document word n-grams, using signature trees.

A single tree over the corpus would prune nothing, because the bitmaps near its root would be saturated. Instead,
sets are partitioned into size-bounded trees, with likely matches co-located, and traversed in two phases:

1. Compare roots across the cluster. A root's bitmap is stored sparsely, one row per set bit, and combines the
   rarest shingles of its sets. Joining these rows computes the bitwise AND of all root pairs at once. A pair is
   pruned unless the overlap upper bound at a shared bit is high enough for their size ranges.
2. Process each remaining pair of trees in one task, which traverses both to compute exact overlaps.

Identical sets are deduplicated to one representative, and sets with too many unique shingles are not indexed.
No step introduces false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log2,
    row_number,
    struct,
    when,
    xxhash64,
)

from fundtrail.llm.links import assign_components
from fundtrail.llm.settings import configure_for_text
from fundtrail.llm.shingles import shingle_set
from fundtrail.llm.signature_forest import SignatureForest
from fundtrail.llm.signature_tree import meets_jaccard_threshold
from fundtrail.scaling.id_filter import IdFilter
from fundtrail.scaling.lineage import materialize, materialize_with_cleanup


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per integer ID, with `n_shingles`, `component_id` (the minimum ID in the connected component)
    and `n_links` (the number of direct matches). See `shingle_set` for how texts of any length are shingled.
    Counting links compares all pairs of distinct near-duplicates, in bounded tiles. Disabling `count_links` omits
    `n_links` and yields the same components, with only linear work for a large group of near-duplicates.

    Null or blank texts never match. Null IDs never match either, and get a null component. Rows with the same ID
    are treated as one document, represented by their largest shingle set. Other columns are ignored, and empty
    input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    spark = configure_for_text(documents.sparkSession)
    texts = documents.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    clusters = materialize_with_cleanup(
        spark, lambda: _build_clusters(texts, width, exact_threshold, count_links)
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum ID in each `cluster_by_jaccard` component, preserving all columns.

    Rows with a null ID or no words are always kept. Rows with the same ID are kept or dropped together.
    """
    clusters = cluster_by_jaccard(
        documents, width, threshold, False, id_column, text_column
    )
    duplicate_ids = clusters.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    return documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )


def _build_clusters(
    texts: DataFrame, width: int, threshold: Fraction, count_links: bool
) -> DataFrame:
    spark = texts.sparkSession
    set_stats = materialize_with_cleanup(
        spark, lambda: _compute_set_stats(texts, width, threshold)
    )
    representatives = materialize(
        set_stats.filter(col("digest").isNotNull())
        .groupBy("digest", "isolated")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    candidates = representatives.filter(~col("isolated"))
    sets = materialize(
        IdFilter(candidates, "id")
        .passed(texts)
        .select("id", inline(array(shingle_set("text", width))))
        .join(candidates, ["id", "digest"])
        .dropDuplicates(["id", "digest"])
        .select("id", "size", "copies", "shingles")
    )
    forest = SignatureForest(
        sets,
        materialize_with_cleanup(
            spark, lambda: _select_prefix_shingles(sets, threshold)
        ),
        threshold,
    )
    link_summaries = forest.all_links() if count_links else forest.connecting_links()
    return assign_components(
        set_stats.drop("isolated"), representatives, link_summaries
    )


def _compute_set_stats(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the `size` and `digest` of each ID's shingle set, flagging sets that cannot match as `isolated`.

    A set is isolated if more than 1 - threshold of its shingles occur in no other set. Sampling twice that share
    of the hash range proves this for most unique texts, at a fraction of the cost of counting every shingle.
    """
    sampled_set = shingle_set("text", width, min(1.0, 2 * float(1 - threshold)))
    sketches = materialize(texts.select("id", inline(array(sampled_set)))).withColumn(
        "owner", xxhash64("digest")
    )
    unique_shingle_counts = (
        sketches.select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    return (
        sketches.groupBy("id")
        .agg(F.max(struct("size", "digest", "owner")).alias("set"))
        .select("id", "set.*")
        .join(materialize(unique_shingle_counts), "owner", "left")
        .select(
            "id",
            "size",
            when(col("id").isNotNull(), col("digest")).alias("digest"),
            (
                ~meets_jaccard_threshold(
                    max_overlap, max_overlap, col("size"), threshold
                )
            ).alias("isolated"),
        )
    )


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering: select the shingles that could be the rarest one a set shares with a match.

    `reach` counts a shingle and the more frequent ones in its set, which bounds the overlap if no rarer shingle
    is shared. `level` is the truncated log2 of the number of sets containing the shingle.
    """
    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    frequency_levels = materialize(
        shared_shingles.select("shingle", log2("count").cast("byte").alias("level"))
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("level"), "shingle")
    return (
        postings.join(frequency_levels, "shingle")
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .filter(
            meets_jaccard_threshold(col("reach"), col("reach"), col("size"), threshold)
        )
    )
