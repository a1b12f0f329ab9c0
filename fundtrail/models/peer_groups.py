"""Cluster funds into peer groups by country allocation, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from fundtrail.functions.numbers import is_finite_positive
from fundtrail.functions.text import country
from fundtrail.operators.snapshots import get_latest_rows
from fundtrail.scaling.lineage import materialize, materialize_and_count
from fundtrail.scaling.ordering import number_rows

_MAX_ITERATIONS = 200
_INIT_STEPS = 5
# A single run can converge to a local optimum that is a third worse than the best.
_NUM_RESTARTS = 3


def cluster_funds_by_country(
    holdings: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each fund's `cluster` and the Euclidean `distance` from its allocation to the cluster centroid.

    An allocation is the fund's latest finite, positive weight per country, normalized to sum to 1.
    """
    shares = materialize(_compute_country_shares(holdings))
    countries, num_countries = materialize_and_count(
        shares.select("country", lit(0).alias("all")).distinct()
    )
    if not num_countries:
        return shares.select(
            "etf_code", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    country_indices = number_rows(countries, ["all"], ["country"], "axis")
    return _with_centroid_distance(
        shares,
        _assign_clusters(
            materialize(
                _build_sparse_vectors(
                    shares.join(country_indices, "country"), num_countries
                )
            ),
            num_clusters,
            seed,
        ),
    )


def _compute_country_shares(holdings: DataFrame) -> DataFrame:
    weights = (
        get_latest_rows(holdings)
        .withColumn("country", country())
        .filter(is_finite_positive("weight_pct") & col("country").isNotNull())
        .groupBy("etf_code", "country")
        .agg(F.sum("weight_pct").alias("weight"))
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy("etf_code"))
    return weights.select("etf_code", "country", share.alias("share"))


def _build_sparse_vectors(shares: DataFrame, size: int) -> DataFrame:
    """Build a sparse vector per fund. Spark has no built-in function for this, so the vector is parsed from JSON."""
    entries = sort_array(
        collect_list(struct((col("axis") - 1).alias("index"), "share"))
    )
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return shares.groupBy("etf_code").agg(parsed["features"].alias("features"))


def _assign_clusters(vectors: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means with several seeds and use the model with the most non-empty clusters, then the lowest cost."""
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        initSteps=_INIT_STEPS,
        maxIter=_MAX_ITERATIONS,
    )
    models = [
        kmeans.setSeed(seed + restart).fit(vectors) for restart in range(_NUM_RESTARTS)
    ]
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return materialize(best_model.transform(vectors).select("etf_code", "cluster"))


def _with_centroid_distance(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each fund's distance to its centroid, including the terms for countries the fund does not hold."""
    members = shares.join(assignments, "etf_code")
    mean = col("mean")
    centroids = (
        members.groupBy("cluster", "country")
        .agg(F.sum("share").alias("total"))
        .withColumn(
            "mean", col("total") / F.sum("total").over(Window.partitionBy("cluster"))
        )
        .withColumn(
            "mean_squared", F.sum(mean * mean).over(Window.partitionBy("cluster"))
        )
        .withColumn("mean_countries", count("*").over(Window.partitionBy("cluster")))
    )
    missing_country_term = when(
        count("*") < F.max("mean_countries"), F.max("mean_squared") - F.sum(mean * mean)
    )
    squared_distance = F.sum((col("share") - mean) ** 2) + greatest(
        missing_country_term, lit(0.0)
    )
    joined = members.join(centroids, ["cluster", "country"])
    return joined.groupBy("etf_code", "cluster").agg(
        sqrt(squared_distance).alias("distance")
    )
