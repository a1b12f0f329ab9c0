"""Fixed-size content fingerprints for groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    shiftleft,
    shiftright,
    xxhash64,
)


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent fingerprint.

    It consists of the row count and two independent 64-bit row hashes, summed in 32-bit halves to avoid overflow.
    """
    # Spark's hashes skip nulls, so include a null mask to detect a value moving to an adjacent column.
    null_mask = sum(
        col(column).isNull().cast("long") * 2**i for i, column in enumerate(columns)
    )
    hashes = [xxhash64(lit(seed), null_mask, *columns) for seed in range(2)]
    halves = [
        shiftright(shiftleft(row_hash, shift), 32)
        for row_hash in hashes
        for shift in (0, 32)
    ]
    return array(count("*"), *map(F.sum, halves))
