"""Optimizer barrier that prevents an expensive expression from being evaluated multiple times per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse a value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in the
    filter. It cannot do that through a generator, and this one yields exactly one row per input row.
    """
    return explode(array(value))
