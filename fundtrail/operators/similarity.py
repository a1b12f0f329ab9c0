"""Fund similarity search, using the Jaccard similarity of all the bonds each fund has ever held."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from fundtrail.functions.hashing import fingerprint
from fundtrail.functions.text import is_bond
from fundtrail.scaling.joins import (
    pair_members,
    find_shared_items,
    tiled_join,
    with_suffix,
)
from fundtrail.scaling.lineage import materialize
from fundtrail.schema import POSITION_KEY

_PAIR_KEY = ["etf_code_a", "etf_code_b"]

# With b bands of r hashes, a pair with similarity s collides in at least one band with probability 1 - (1 - s^r)^b.
_MAX_FALSE_NEGATIVE_RATE = 0.0003
_MAX_HASHES = 512
_BANDS_PER_BLOCK = 8


def find_similar_funds(holdings: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return the fund pairs at or above `min_similarity`, with their exact Jaccard similarity.

    Candidates come from MinHash LSH tuned to the threshold. The false negative rate is 0.03% at the threshold
    and zero for identical bond sets. Funds with identical sets are deduplicated to one representative for the search.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    fund_bonds = materialize(
        holdings.filter(is_bond()).select("etf_code", *POSITION_KEY).distinct()
    )
    fingerprints = fund_bonds.groupBy("etf_code").agg(
        fingerprint(POSITION_KEY).alias("content")
    )
    representatives = fingerprints.groupBy("content").agg(
        F.min("etf_code").alias("original")
    )
    funds = materialize(fingerprints.join(representatives, "content").drop("content"))

    representative_buckets = _compute_minhash_buckets(
        fund_bonds, *_choose_lsh_params(min_similarity)
    ).join(funds.filter("etf_code = original"), "etf_code")
    buckets = materialize(
        representative_buckets.select("etf_code", explode("buckets").alias("bucket"))
    )
    candidates = (
        pair_members(buckets, ["bucket"], "etf_code").select(*_PAIR_KEY).distinct()
    )
    small_size = col("size_small")
    large_size = col("size_large")
    intersection_size = count("*")
    representative_pairs = (
        find_shared_items(candidates, fund_bonds, "etf_code", POSITION_KEY)
        .filter(small_size / large_size >= min_similarity)
        .groupBy(
            col("etf_code_a").alias("original_a"),
            col("etf_code_b").alias("original_b"),
            small_size,
            large_size,
        )
        .agg(
            (intersection_size / (small_size + large_size - intersection_size)).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
    )

    identical_pairs = pair_members(funds, ["original"], "etf_code").select(
        *_PAIR_KEY, lit(1.0).alias("similarity")
    )
    # Each pair expands to the cross product of two duplicate groups, so both joins are tiled to handle the fan-out.
    left_expanded = tiled_join(
        materialize(representative_pairs),
        with_suffix(funds, "a"),
        ["original_a"],
        "original_b",
        _PAIR_KEY[0],
    )
    similar_pairs = tiled_join(
        materialize(left_expanded), with_suffix(funds, "b"), ["original_b"], *_PAIR_KEY
    )
    return identical_pairs.union(
        similar_pairs.select(least(*_PAIR_KEY), greatest(*_PAIR_KEY), "similarity")
    )


def _choose_lsh_params(min_similarity: float) -> tuple[int, int]:
    """Return the band count and hashes per band, using the largest (most selective) bands within the hash budget."""

    def compute_num_bands(band_size: int) -> int:
        return math.ceil(
            math.log(
                _MAX_FALSE_NEGATIVE_RATE,
                max(1 - min_similarity**band_size, _MAX_FALSE_NEGATIVE_RATE),
            )
        )

    hashes_per_band = max(
        (n for n in range(2, 9) if n * compute_num_bands(n) <= _MAX_HASHES), default=1
    )
    return compute_num_bands(hashes_per_band), hashes_per_band


def _compute_minhash_buckets(
    fund_bonds: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute each fund's LSH `buckets`, one per band, with one row per block of bands to keep the aggregate narrow."""

    def hash_band(band: int) -> Column:
        seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return xxhash64(*(F.min(xxhash64("bond", lit(seed))) for seed in seeds))

    return (
        fund_bonds.withColumn("bond", xxhash64(*POSITION_KEY))
        .withColumn(
            "block",
            explode(sequence(lit(1), lit(math.ceil(num_bands / _BANDS_PER_BLOCK)))),
        )
        .withColumn("bond", xxhash64("bond", "block"))
        .groupBy("etf_code", "block")
        .agg(array(*map(hash_band, range(_BANDS_PER_BLOCK))).alias("buckets"))
    )
