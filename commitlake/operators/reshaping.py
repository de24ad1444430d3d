"""Flatten and rename columns. Each transformation is a single projection, so column pruning still applies."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns named by their dotted paths. Arrays are left unchanged."""
    return df.select(
        *(
            _column_from_path(*path).alias(".".join(path))
            for path in _leaf_paths(df.schema)
        )
    )


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order. Missing columns are skipped."""
    return df.select(
        *(
            _column_from_path(old).alias(new)
            for old, new in column_mapping.items()
            if old in df.columns
        )
    )


def _leaf_paths(schema: StructType, *prefix: str) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, *prefix, field.name)
        else:
            yield *prefix, field.name


def _column_from_path(*path: str) -> Column:
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))
