"""Row-level helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build the ``document`` key from the id and a text hash, to distinguish texts with null or duplicate ids."""
    # Nullable to match the materialized schema. Otherwise a join would cast the key and reshuffle co-partitioned rows.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("document")


def with_row_struct(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, avoiding name collisions with helper columns."""
    return documents.select(*columns, F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Spark shuffles only each task's first row per key."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def row_hash() -> Column:
    """Hash the ``row`` struct from ``with_row_struct`` as a tiebreaker that also supports non-orderable columns."""
    return F.xxhash64(F.col("row").cast("string"))
