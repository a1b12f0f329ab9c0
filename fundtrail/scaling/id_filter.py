"""Filter a scan by ID using a broadcast bitmap, to avoid shuffling wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum bitmap size in 64-bit words (8 MB), so it can be broadcast regardless of the number of IDs.
_BITMAP_WORDS = 1 << 20


class IdFilter:
    """A single-hash Bloom filter over IDs. It has no false negatives; false positives increase as the bitmap fills."""

    def __init__(self, rows: DataFrame, id_col: str):
        id_hash = xxhash64(id_col)
        self._word = pmod(shiftright(id_hash, 6), lit(_BITMAP_WORDS))
        self._bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(id_hash, lit(64)).cast("int")
        )
        self._bitmap = rows.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bit).alias("_bits")
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID might be in the filter."""
        return self._where(rows, self._is_set())

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID is definitely not in the filter, the exact complement of `passed`."""
        return self._where(rows, ~self._is_set())

    def _is_set(self) -> Column:
        return coalesce(col("_bits").bitwiseAND(self._bit) != 0, lit(False))

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        joined_df = rows.join(
            broadcast(self._bitmap), self._word == col("_word"), "left"
        )
        return joined_df.filter(condition).drop("_word", "_bits")
