"""Long and wide reshaping with explicit rules for missing and surplus pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_to_columns(df: DataFrame, column: str, names: Sequence[str], delim: str = " ",
                     too_many: str = "error") -> DataFrame:
    """Split a text column into named columns.

    Too few pieces leave the trailing columns null. Too many pieces fail the
    job (``too_many="error"``) or are dropped (``"drop"``). The check is a
    filter, so it runs on every row that reaches the output.
    """
    parts = F.split(F.col(column), delim, -1)
    if too_many == "error":
        guard = F.when(F.size(parts) > len(names), F.raise_error(F.concat(
            F.lit(f"{column} has more than {len(names)} pieces: "), F.col(column))))
        df = df.where(F.coalesce(guard, F.lit(True)))
    elif too_many != "drop":
        raise ValueError("too_many must be 'error' or 'drop'")
    return df.withColumns({n: F.get(parts, i) for i, n in enumerate(names)})


def unpivot_offsets(df: DataFrame, ids: Sequence[str], columns: Sequence[str], offset_name: str = "offset",
                    value_name: str = "value", offsets: Sequence[int] | None = None) -> DataFrame:
    """Turn ``columns`` into rows, nulls kept; the n-th column (from 0) gets offset n.

    Only the ``offsets`` asked for are produced, so rows that would be
    filtered out right after are never made.
    """
    wanted = list(range(len(columns))) if offsets is None else list(offsets)
    pairs = F.array(*[F.struct(F.lit(i).alias(offset_name), F.col(columns[i]).alias(value_name)) for i in wanted])
    return df.select(*ids, F.inline(pairs))
