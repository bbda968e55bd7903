"""Formatting of aggregated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prose_list(arr) -> Column:
    """English list of an array: ``a``; ``a and b``; ``a, b, and c``. Null items print ``NA``."""
    a = F.transform(F.col(arr) if isinstance(arr, str) else arr, lambda x: F.coalesce(x, F.lit("NA")))
    n = F.size(a)
    return (F.when(n == 0, F.lit(""))
            .when(n == 1, F.element_at(a, 1))
            .when(n == 2, F.array_join(a, " and "))
            .otherwise(F.concat(F.array_join(F.slice(a, F.lit(1), n - 1), ", "), F.lit(", and "),
                                F.element_at(a, -1))))
