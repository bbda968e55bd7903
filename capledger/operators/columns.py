"""Column selection and reshaping resolved against the schema while the plan is built."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _match(name: str, patterns: Iterable[str], test, ignore_case: bool) -> bool:
    n = name.lower() if ignore_case else name
    return any(test(n, p.lower() if ignore_case else p) for p in patterns)


def select_by_pattern(df: DataFrame, starts_with: Sequence[str] = (), ends_with: Sequence[str] = (),
                      contains: Sequence[str] = (), all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                      drop: bool = False, ignore_case: bool = True) -> DataFrame:
    """Keep (or with ``drop`` remove) columns chosen by prefix, suffix, substring or name.

    Names in ``all_of`` must exist; names in ``any_of`` may be missing.
    Column order is kept.
    """
    missing = [c for c in all_of if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    chosen = {c for c in df.columns if (
        _match(c, starts_with, str.startswith, ignore_case) or _match(c, ends_with, str.endswith, ignore_case)
        or _match(c, contains, lambda a, b: b in a, ignore_case) or c in all_of or c in any_of)}
    keep = [c for c in df.columns if (c in chosen) != drop]
    return df.select(*keep)


def rename_relocate(df: DataFrame, renames: dict[str, str] | None = None, first: Sequence[str] = (),
                    last: Sequence[str] = (), before: str | None = None, after: str | None = None,
                    move: Sequence[str] = ()) -> DataFrame:
    """Rename columns (``{new: old}``), then move ``first``/``last`` columns, or ``move`` beside a column."""
    if renames:
        df = df.withColumnsRenamed({old: new for new, old in renames.items()})
    cols = [c for c in df.columns if c not in set(first) | set(last) | set(move)]
    if move:
        anchor = before or after
        i = cols.index(anchor) + (0 if before else 1)
        cols = cols[:i] + list(move) + cols[i:]
    return df.select(*first, *cols, *last)


def map_columns(df: DataFrame, fn: Callable[[Column], Column], names: Sequence[str] = (),
                suffix: str | None = None, dtype: type[T.DataType] | None = None) -> DataFrame:
    """Apply one expression to every column chosen by name, name suffix or type, in one projection."""
    chosen = [f.name for f in df.schema.fields
              if f.name in names or (suffix and f.name.endswith(suffix)) or (dtype and isinstance(f.dataType, dtype))]
    return df.withColumns({c: fn(F.col(c)) for c in chosen})


def when_column_present(df: DataFrame, column: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step only when the table has the column."""
    return fn(df) if column in df.columns else df


def with_stored(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later columns and filters use them.

    Spark puts the definition of an ordinary column wherever it is used, so
    that long chains of text patterns are computed again and again.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
