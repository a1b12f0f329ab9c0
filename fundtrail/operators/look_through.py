"""Compute look-through country exposure for funds of funds, supporting arbitrary depth and cycles.

Let D be the funds' direct shares in each location and P their shares in other funds. The exposure is then
D + PD + PPD + ... Both sparse matrices are stored in one table of entries and multiplied with a join and a sum.
An entry is a *link* if it has a `held_fund`; otherwise it represents its `location`, which may itself be null.
"""

import itertools
import math
import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from fundtrail.functions.numbers import is_finite_positive, null_to_zero
from fundtrail.operators.snapshots import get_latest_rows
from fundtrail.scaling.joins import join_null_safe
from fundtrail.scaling.lineage import materialize, materialize_and_measure

_CELL_KEY = ["etf_code", "held_fund", "location"]
_TOLERANCE = 1e-12
_PASSES_PER_RESCALING = 8
# Limit on the products generated by squaring P: the larger of a fixed budget and a per-link budget.
_SQUARING_ALLOWANCE = 5_000_000
_PRODUCTS_PER_LINK = 16
_ANDERSON_HISTORY_SIZE = 12


def look_through_exposure(holdings: DataFrame) -> DataFrame:
    """Return each fund's total `exposure_pct` per location and the `direct_pct` from its direct holdings.

    Uses each fund's latest rows with finite, positive weights, normalized to 100. A row whose ticker matches a
    fund code is a holding in that fund. Weight trapped in a closed cycle of funds contributes no exposure.
    """
    entries = _compute_direct_shares(holdings)
    direct_exposure = _filter_location_cells(entries)

    # Most funds hold no other fund. Substitute these leaf funds once and exclude them from the iteration.
    parent_funds = _filter_fund_links(entries).select("etf_code").distinct()
    leaf_exposure = direct_exposure.join(parent_funds, "etf_code", "left_anti")
    parent_exposure = _propagate_shares(
        direct_exposure.join(parent_funds, "etf_code")
        .unionByName(_multiply_matrices(_filter_fund_links(entries), leaf_exposure))
        .unionByName(
            _filter_fund_links(entries).join(
                parent_funds.toDF("held_fund"), "held_fund"
            )
        )
    )
    return (
        parent_exposure.unionByName(leaf_exposure)
        .unionByName(
            direct_exposure.withColumnRenamed("share", "own_share"),
            allowMissingColumns=True,
        )
        .groupBy("etf_code", "location")
        .agg(
            (100 * F.sum("share")).alias("exposure_pct"),
            (100 * F.sum("own_share")).alias("direct_pct"),
        )
        .fillna({"direct_pct": 0.0})
        .filter(col("exposure_pct") > 0)
    )


def _compute_direct_shares(holdings: DataFrame) -> DataFrame:
    """Return each fund's direct shares. A fund with no valid weights gets a self-loop, so it adds no exposure."""
    has_valid_weight = is_finite_positive("share")
    latest_rows = materialize(
        get_latest_rows(holdings).select(
            "etf_code", "ticker", "location", col("weight_pct").alias("share")
        )
    )
    funds = latest_rows.groupBy(col("etf_code").alias("held_fund")).agg(
        count_if(has_valid_weight).alias("usable_rows")
    )
    self_loops = funds.filter(col("usable_rows") == 0).select(
        "held_fund", "held_fund", lit(None), lit(1.0)
    )
    weights = (
        latest_rows.filter(has_valid_weight)
        .join(funds, col("ticker") == col("held_fund"), "left")
        .withColumn("location", when(col("held_fund").isNull(), col("location")))
    )
    return materialize(_normalize_shares(_sum_shares(weights)).union(self_loops))


def _propagate_shares(entries: DataFrame) -> DataFrame:
    """Sum D + PD + PPD + ... until the location shares converge and no new locations appear.

    Each iteration normally replaces D with D + PD and P with PP, doubling the depth covered. If PP would be much
    denser than P (e.g. around a fund with high in-degree and out-degree), low-degree funds are substituted first.
    If the result is still too dense, fall back to an iterative solver that only multiplies P by the exposures.
    """
    entries, num_links, converged = _accumulate(entries.limit(0), entries)
    max_products = max(_SQUARING_ALLOWANCE, _PRODUCTS_PER_LINK * num_links)
    previous_num_paths = math.inf
    for iteration in itertools.count(1):
        if converged or not num_links:
            return _filter_location_cells(entries)
        path_counts = _count_two_hop_paths(_filter_fund_links(entries))
        num_paths = (
            num_links**2
            if num_links**2 <= max_products
            else path_counts.agg(null_to_zero(F.sum("paths"))).first()[0]
        )
        if num_paths <= max_products:
            # Renormalize periodically: squaring doubles rounding errors, which accumulate in nearly closed cycles.
            if iteration % _PASSES_PER_RESCALING == 0:
                entries = materialize(_normalize_shares(entries))
            entries, num_links, converged = _accumulate(
                _filter_location_cells(entries),
                _multiply_matrices(_filter_fund_links(entries), entries),
            )
        elif 2 * num_paths <= previous_num_paths:
            low_degree_funds = materialize(
                path_counts.filter(col("paths") <= _PRODUCTS_PER_LINK * col("links"))
            )
            substituted = _multiply_matrices(
                _filter_fund_links(entries).join(
                    low_degree_funds, "held_fund", "left_semi"
                ),
                entries,
            )
            entries, num_links, _ = _accumulate(
                entries.join(low_degree_funds, "held_fund", "left_anti"), substituted
            )
            previous_num_paths = num_paths
        else:
            return _solve_iteratively(
                _filter_fund_links(entries), _filter_location_cells(entries)
            )


def _solve_iteratively(links: DataFrame, direct_exposure: DataFrame) -> DataFrame:
    """Solve X = D + PX to within tolerance using Anderson acceleration, a Krylov method (Walker and Ni, 2011).

    Each estimate combines recent values of D + PX to minimize the residual, so even nearly closed cycles need
    few iterations. While progress stalls, fall back to plain fixed-point iteration, which always converges.
    """
    empty_history = array().cast("array<double>")
    state = direct_exposure.withColumns(
        {"images": empty_history, "residuals": empty_history}
    )
    num_entries = 0
    best_residual, stall_count = math.inf, 0
    for iteration in itertools.count(1):
        index_pairs = list(
            itertools.product(range(min(iteration, _ANDERSON_HISTORY_SIZE)), repeat=2)
        )
        residuals = col("residuals")
        state, metrics = materialize_and_measure(
            _apply_fixed_point_step(links, direct_exposure, state),
            size=count("*"),
            worst=null_to_zero(F.max(F.abs(residuals[0]))),
            products=array(
                *(
                    F.sum(residuals[min(pair)] * residuals[max(pair)])
                    for pair in index_pairs
                )
            ),
        )
        if metrics["size"] == num_entries and metrics["worst"] <= _TOLERANCE / 100:
            # Every entry is reachable, so its true share is positive. Clamp it to guard against rounding errors.
            return state.select(
                *_CELL_KEY,
                greatest(col("images")[0], lit(sys.float_info.min)).alias("share"),
            )
        num_entries = metrics["size"]
        stall_count = 0 if metrics["worst"] < best_residual else stall_count + 1
        best_residual = min(best_residual, metrics["worst"])
        coefficients = (
            _solve_mixing_coefficients(metrics["products"])
            if num_entries and stall_count < _ANDERSON_HISTORY_SIZE
            else [1.0]
        )
        state = state.withColumn(
            "share",
            sum(coef * col("images")[lag] for lag, coef in enumerate(coefficients)),
        )


def _apply_fixed_point_step(
    links: DataFrame, direct_exposure: DataFrame, state: DataFrame
) -> DataFrame:
    """Prepend D + PX to each entry's `images`, and its difference from the estimate X to `residuals`."""

    def prepend_to_history(value: Column, column: str) -> Column:
        history = coalesce(column, array_repeat(lit(0.0), _ANDERSON_HISTORY_SIZE))
        return F.slice(array_prepend(history, value), 1, _ANDERSON_HISTORY_SIZE).alias(
            column
        )

    images = _sum_shares(
        direct_exposure.unionByName(_multiply_matrices(links, state))
    ).withColumnRenamed("share", "image")
    image = col("image")
    return join_null_safe(images, state, _CELL_KEY, "left").select(
        *_CELL_KEY,
        prepend_to_history(image, "images"),
        prepend_to_history(image - null_to_zero("share"), "residuals"),
    )


def _solve_mixing_coefficients(products: list[float]) -> list[float]:
    """Return coefficients summing to 1 that minimize the combined residual, given the residuals' inner products."""
    gram = np.array(products).reshape(math.isqrt(len(products)), -1)
    scale = 1 / np.sqrt(np.maximum(gram.diagonal(), 1e-60))
    coefficients = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(len(gram)), scale
    )
    return (coefficients / coefficients.sum()).tolist()


def _filter_fund_links(entries: DataFrame) -> DataFrame:
    return entries.filter(col("held_fund").isNotNull())


def _filter_location_cells(entries: DataFrame) -> DataFrame:
    return entries.filter(col("held_fund").isNull())


def _sum_shares(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_CELL_KEY).agg(F.sum("share").alias("share"))


def _normalize_shares(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("etf_code").agg(F.sum("share").alias("total"))
    return entries.join(totals, "etf_code").select(
        *_CELL_KEY, (col("share") / col("total")).alias("share")
    )


def _multiply_matrices(links: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace each held fund with its own entries, scaled by the share held."""
    left = links.select(
        "etf_code", col("held_fund").alias("via"), col("share").alias("scale")
    )
    right = entries.select(
        col("etf_code").alias("via"), "held_fund", "location", "share"
    )
    return left.join(right, "via").select(
        *_CELL_KEY, (col("scale") * col("share")).alias("share")
    )


def _accumulate(
    entries: DataFrame, increments: DataFrame
) -> tuple[DataFrame, int, bool]:
    """Add `increments` to `entries`. Return the sum, its link count, and whether the location shares converged."""
    totals, metrics = materialize_and_measure(
        entries.withColumn("gain", lit(0.0))
        .unionByName(increments.withColumn("gain", col("share")))
        .groupBy(*_CELL_KEY)
        .agg(F.sum("share").alias("share"), F.sum("gain").alias("gain")),
        links=count("held_fund"),
        growing=count_if(
            col("held_fund").isNull() & (col("gain") > _TOLERANCE * col("share"))
        ),
    )
    return totals.drop("gain"), metrics["links"], not metrics["growing"]


def _count_two_hop_paths(links: DataFrame) -> DataFrame:
    """Count each `held_fund`'s inbound and outbound `links`, and the two-hop `paths` that pass through it."""
    endpoints = links.select("held_fund", lit(True).alias("inward")).union(
        links.select("etf_code", lit(False))
    )
    num_paths = count_if("inward") * count_if(~col("inward"))
    return endpoints.groupBy("held_fund").agg(
        count("*").alias("links"), num_paths.alias("paths")
    )
