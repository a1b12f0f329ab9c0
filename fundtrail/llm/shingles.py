"""Conversion of texts to sets of word n-grams (shingles), each represented by a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def shingle_set(
    text: Column | str, ngram_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct with the `size`, 128-bit `digest` and sorted `shingles` of a text's word n-gram set.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `ngram_size` words yields one
    shingle of all its words; a text with no words has no shingles and a null digest. If `sample_fraction` is
    below 1, `shingles` only includes hashes in that fraction of the hash range, which is the same for every text.
    """
    max_hash = int(sample_fraction * 2**64) - 2**63 - 1

    @arrow_udf("size long, digest binary, shingles array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_hash_shingle_sets(texts, ngram_size))
        sampled_sets = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, shingle_sets), pa.int64()),
                pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                        for hashes in shingle_sets
                    ],
                    pa.binary(),
                ),
                pa.array(sampled_sets, pa.list_(pa.int64())),
            ],
            ["size", "digest", "shingles"],
        )

    return compute_shingles(text)


def _hash_shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64).view(
        np.int64
    )[encoded.indices.to_numpy()]

    for word_hashes in np.split(hashes, words.offsets.to_numpy()[1:])[:-1]:
        n_shingles = max(len(word_hashes) - ngram_size + 1, 1)
        shingles = word_hashes[:n_shingles]
        for offset in range(1, min(ngram_size, len(word_hashes))):
            shingles = (
                shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
