"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from fundtrail.functions.dates import month_start
from fundtrail.functions.numbers import is_finite
from fundtrail.functions.text import is_bond
from fundtrail.schema import POSITION_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_LOG_REGISTERS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A frequent-items sketch with c counters has an error below 3.5 / c of the total row count.
_COUNTERS_PER_FREQUENT_NAME = 14
_NUM_MERGE_TASKS = 64


def build_bond_sketches(holdings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of bonds per location and month. Sketches of overlapping loads are safe to merge."""
    return (
        holdings.filter(is_bond() & col("location").isNotNull())
        .groupBy("location", month_start("date_of_pull").alias("month"))
        .agg(hll_sketch_agg(xxhash64(*POSITION_KEY), _LOG_REGISTERS).alias("bonds"))
    )


def estimate_distinct_bonds(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bonds per location and month from the output of `build_bond_sketches`.

    Rows with a null month hold each location's estimate across all months.
    """
    return sketches.groupingSets(
        [["location", "month"], ["location"]], "location", "month"
    ).agg(hll_sketch_estimate(hll_union_agg("bonds")).alias("distinct_bonds"))


def estimate_yield_quantiles(holdings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of finite yields per date and sector; each is an observed value."""
    quantiles = percentile_approx(
        "ytm_pct", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        holdings.filter(is_finite("ytm_pct"))
        .groupBy("date_of_pull", "sector")
        .agg(
            count("*").alias("num_yields"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def find_frequent_names(holdings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find, in one pass, every name with a relative frequency of at least `min_share`, and none below half that.

    Null names are excluded. The error in `approx_rows` is at most `min_share / 4` of the remaining row count.
    """
    num_counters = lit(math.ceil(_COUNTERS_PER_FREQUENT_NAME / min_share))
    # Merge in two stages so that no single task receives a sketch from every other task.
    partial_sketches = (
        holdings.filter(col("name").isNotNull())
        .select("name")
        .groupBy(spark_partition_id() % _NUM_MERGE_TASKS)
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col("name"), num_counters).alias(
                "summary"
            ),
        )
    )
    # Group by a constant so that empty input produces no sketch; Spark cannot evaluate an empty one.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("summary"), num_counters).alias(
            "summary"
        ),
    )
    top_names = call_function(
        "approx_top_k_estimate", col("summary"), lit(math.ceil(2 / min_share))
    )
    return (
        merged_sketch.select("rows", inline(top_names))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("name"), col("count").alias("approx_rows"))
    )
