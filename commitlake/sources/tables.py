"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commitlake.schemas import TABLE_SCHEMAS

# Streams process a backlog in micro-batches of about this size, which limits the work lost on interruption.
BYTES_PER_BATCH = 256 << 30


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream."""
    # Use a glob because the streaming file source rejects a plain path to a single file.
    pattern = table_path(data_dir, f"{{{table}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
