"""General helpers for building columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row when added as a new column.

    Predicate pushdown inlines a column's expression into each downstream filter that uses it, but skips generators.
    """
    return F.explode(F.array(value))


def row_digest(columns: Iterable[str]) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null indicator is hashed too."""
    return F.expr(
        "xxhash64("
        + ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
        + ")"
    )


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percentage(numerator: str, denominator: str, decimals: int) -> Column:
    """Return ``100 * numerator / denominator`` for two count columns, rounded half up; null if ``denominator`` is 0.

    Integer arithmetic avoids the floating-point error that would misround ties such as 2.675.
    """
    scale = 10**decimals
    return F.expr(
        f"(({200 * scale} * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)) / {scale}"
    )
