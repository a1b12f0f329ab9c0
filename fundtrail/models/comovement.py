"""Correlation and principal component analysis of daily yield changes across countries."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    covar_pop,
    explode,
    get,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    signum,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fundtrail.functions.barrier import pushdown_barrier
from fundtrail.functions.numbers import round_float_noise, null_to_zero
from fundtrail.functions.text import country
from fundtrail.operators.prices import compute_daily_yield_changes
from fundtrail.scaling.joins import pair_members, with_suffix
from fundtrail.scaling.lineage import materialize, materialize_and_measure
from fundtrail.scaling.ordering import exact_median

_MIN_DATES = 20


def country_moves(holdings: DataFrame, min_dates: int = _MIN_DATES) -> DataFrame:
    """Return each country's `move` per date: the exact median of its bonds' daily yield changes across all funds.

    Countries with moves on fewer than `min_dates` dates are excluded.
    """
    changes = compute_daily_yield_changes(holdings).withColumn(
        "country", pushdown_barrier(country())
    )
    return (
        exact_median(
            changes.filter(col("country").isNotNull()),
            ["country", "date_of_pull"],
            "ytm_change",
        )
        .withColumn("dates", count("*").over(Window.partitionBy("country")))
        .filter(col("dates") >= min_dates)
        .select("country", "date_of_pull", round_float_noise("median").alias("move"))
    )


def country_yield_correlation(
    holdings: DataFrame, min_dates: int = _MIN_DATES
) -> DataFrame:
    """Return the Pearson correlation of each country pair's moves on shared dates, or null if either is constant."""
    a, b = col("move_a"), col("move_b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        pair_members(
            materialize(country_moves(holdings, min_dates)), ["date_of_pull"], "country"
        )
        .groupBy("country_a", "country_b")
        .agg(
            count("*").alias("num_dates"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter(col("num_dates") >= min_dates)
    )


def country_yield_factors(
    holdings: DataFrame, num_factors: int = 3, min_dates: int = _MIN_DATES
) -> DataFrame:
    """Return each country's `loading` on the top principal components of the moves, treating missing moves as 0.

    Each factor's sign is chosen so that its largest-magnitude loading is positive. Spark reduces the moves to a
    small Gram matrix, over countries or dates, whichever is smaller, and only that is decomposed on the driver.
    Both matrices have the same non-zero eigenvalues, so the result is the same and the number of dates bounds the
    matrix size.
    """
    moves, metrics = materialize_and_measure(
        country_moves(holdings, min_dates),
        dates=collect_set("date_of_pull"),
        countries=count_distinct("country"),
    )
    scores = _normalize_series(moves, metrics["dates"])
    if metrics["countries"] <= len(metrics["dates"]):
        loadings = _compute_top_eigenvectors(
            scores, "country", "date_of_pull", num_factors
        )
    else:
        nonzero_factors = materialize(
            scores.join(
                _compute_top_eigenvectors(
                    scores, "date_of_pull", "country", num_factors
                ),
                "date_of_pull",
            )
            .filter(round_float_noise("eigenvalue") > 0)
            .groupBy("factor", "country", "eigenvalue", "explained_share")
            .agg(
                (F.sum(col("score") * col("loading")) / sqrt("eigenvalue")).alias(
                    "loading"
                )
            )
        )
        loadings = nonzero_factors.drop("eigenvalue").unionByName(
            _pad_zero_variance_factors(scores, nonzero_factors, num_factors)
        )
    sign = min_by(
        signum("loading"), struct(-round_float_noise(F.abs("loading")), "country")
    )
    return loadings.join(
        loadings.groupBy("factor").agg(sign.alias("sign")), "factor"
    ).select(
        "factor",
        "country",
        (col("sign") * col("loading")).alias("loading"),
        "explained_share",
    )


def _normalize_series(moves: DataFrame, dates: list[date]) -> DataFrame:
    """Return a `score` per country and date, scaling each series to zero mean and unit norm. Drop constant series."""
    series = moves.groupBy("country").agg(
        map_from_entries(collect_list(struct("date_of_pull", "move"))).alias("moves")
    )
    move = col("move")
    by_country = Window.partitionBy("country")
    norm = stddev_pop(move).over(by_country) * len(dates) ** 0.5
    return (
        series.withColumn("date_of_pull", explode(lit(dates).cast("array<date>")))
        .withColumn("move", null_to_zero(try_element_at("moves", "date_of_pull")))
        .select(
            "country",
            "date_of_pull",
            try_divide(move - avg(move).over(by_country), norm).alias("score"),
        )
        .filter(col("score").isNotNull())
    )


def _pad_zero_variance_factors(
    scores: DataFrame, nonzero_factors: DataFrame, num_factors: int
) -> DataFrame:
    """Return the zero-eigenvalue factors needed to pad the result to `num_factors`.

    Any unit vectors orthogonal to the other factors are valid. They can always be constructed from the first
    `num_factors` countries, so the remaining countries get a loading of zero.
    """
    countries = scores.select("country").distinct()
    first_countries = [
        row.country for row in countries.orderBy("country").limit(num_factors).collect()
    ]
    loadings = (
        nonzero_factors.filter(col("country").isin(first_countries))
        .orderBy("factor", "country")
        .collect()
    )
    num_nonzero = len({row.factor for row in loadings})
    _, _, basis = np.linalg.svd(
        np.array([row.loading for row in loadings]).reshape(
            num_nonzero, len(first_countries)
        )
    )
    vectors = lit(basis[num_nonzero:].tolist()).cast("array<array<double>>")
    country_index = (
        array_position(lit(first_countries).cast("array<string>"), col("country")).cast(
            "int"
        )
        - 1
    )
    return countries.select("country", posexplode(vectors)).select(
        (col("pos") + num_nonzero + 1).alias("factor"),
        "country",
        null_to_zero(get("col", country_index)).alias("loading"),
        lit(0.0).alias("explained_share"),
    )


def _compute_top_eigenvectors(
    scores: DataFrame, axis: str, sum_axis: str, num_factors: int
) -> DataFrame:
    """Return the top eigenvectors of the scores' Gram matrix indexed by `axis`, which must have low cardinality."""
    row_key, column_key = f"{axis}_a", f"{axis}_b"
    matrix_rows = sorted(
        with_suffix(scores, "a", [sum_axis])
        .join(with_suffix(scores, "b", [sum_axis]), sum_axis)
        .groupBy(row_key, column_key)
        .agg(F.sum(col("score_a") * col("score_b")).alias("product"))
        .groupBy(row_key)
        .agg(sort_array(collect_list(struct(column_key, "product")))["product"])
        .collect()
    )
    size = len(matrix_rows)
    values, vectors = np.linalg.eigh(
        np.array([products for _, products in matrix_rows]).reshape(size, size)
    )
    top_indices = np.arange(size)[::-1][:num_factors]
    eigenvalues = np.repeat(values[top_indices].clip(min=0), size)
    table = pa.table(
        {
            "factor": np.repeat(size - top_indices, size).astype("int32"),
            axis: [label for label, _ in matrix_rows] * len(top_indices),
            "loading": vectors[:, top_indices].T.ravel(),
            "eigenvalue": eigenvalues,
            "explained_share": eigenvalues / values.sum(),
        }
    )
    return scores.sparkSession.createDataFrame(table).withColumn(
        axis, col(axis).cast(scores.schema[axis].dataType)
    )
