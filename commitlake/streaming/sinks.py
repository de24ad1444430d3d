"""Streaming sinks that write to warehouse tables with exactly-once semantics across restarts.

With ``follow`` a stream runs indefinitely; otherwise it stops after processing all available data.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commitlake.errors import LakeError
from commitlake.scratch import temporary_scratch
from commitlake.sources.files import Folder
from commitlake.sources.warehouse import Warehouse

# How often a long-running stream polls for new files.
POLL_INTERVAL = "5 seconds"

# Compaction fan-in: this many partial aggregates, each covering the same number of batches, are merged into one.
PARTS_PER_FOLD = 16

_APPENDED = "stream"
_CHECKPOINT_FOLDER = "_checkpoint"
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class IncrementalAggregation:
    """An aggregation in which ``summarize`` aggregates a batch and ``combine`` merges the partial aggregates.

    ``combine`` must preserve their schema. ``view`` is the final SQL query, with ``{parts}`` as a placeholder for
    the stored partial aggregates.
    """

    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    view: str


def start_append_stream(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    follow: bool,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once. Readers only see files from committed batches."""
    location = warehouse.path(table, _APPENDED)
    query = (
        _create_stream_writer(warehouse, table, rows, follow)
        .partitionBy(*partition_by)
        .format("parquet")
        .start(location)
    )
    # A restore points the table at a copy. Point it back at the sink folder, which has those rows plus any newer ones.
    if not warehouse.exists(table) or warehouse.describe(table).location != location:
        warehouse.link(table, location, rows.schema)
    return query


def start_deduplicated_stream(
    warehouse: Warehouse, table: str, rows: DataFrame, follow: bool, key: Sequence[str]
) -> StreamingQuery:
    """Append the first row for each ``key``, dropping duplicates regardless of how late they arrive.

    Keys can never be evicted, so state is stored in RocksDB, on executor disk rather than on the heap.
    """
    deduplicated_df = _deduplicate_arrow_batches(rows, key).dropDuplicates(list(key))
    conf = rows.sparkSession.conf
    configured_provider = conf.get(_STATE_STORE_CONF_KEY, None)
    conf.set(_STATE_STORE_CONF_KEY, configured_provider or _ROCKSDB)
    try:
        # A stream copies the session config when it starts, so the override can be unset afterwards.
        return start_append_stream(warehouse, table, deduplicated_df, follow)
    finally:
        if not configured_provider:
            conf.unset(_STATE_STORE_CONF_KEY)


def start_aggregation_stream(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    follow: bool,
    aggregation: IncrementalAggregation,
) -> StreamingQuery:
    """Incrementally maintain the view ``table``, at a cost that scales with batch size rather than table size.

    Late rows always count, so a state store could never be evicted by a watermark. Instead, each batch's partial
    aggregate becomes a new partition of ``<table>_parts``, and the view rolls them up. Tiered compaction keeps both
    the partition count and write amplification logarithmic in the number of batches. The batch ID is committed
    atomically with its partition, so replayed batches are detected and skipped.
    """
    partials_table = get_partials_table_name(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_id = warehouse.progress(partials_table).get("batch_id", -1) + 1
        if batch_id > expected_id:
            raise LakeError(
                f"{table} lacks batches {expected_id} to {batch_id - 1}, as after a restore; its counts are short"
            )
        if batch_id == expected_id:
            with temporary_scratch(batch_df.sparkSession, apart=True):
                _write_partial_aggregate(
                    warehouse,
                    partials_table,
                    aggregation.summarize(batch_df),
                    batch_id,
                    aggregation.combine,
                )
        if not warehouse.exists(table):
            warehouse.create_view(
                table, aggregation.view.format(parts=f"{{{partials_table}}}")
            )

    return (
        _create_stream_writer(warehouse, table, rows, follow)
        .foreachBatch(process_batch)
        .start()
    )


def get_partials_table_name(table: str) -> str:
    """Return the name of the table where ``start_aggregation_stream`` stores partial aggregates for the view ``table``."""
    return f"{table}_parts"


def has_checkpoint(warehouse: Warehouse, table: str) -> bool:
    """Whether a stream keeps its read positions with this table."""
    return Folder(warehouse.spark, warehouse.path(table, "")).exists(_CHECKPOINT_FOLDER)


def read_appended_rows(warehouse: Warehouse, table: str) -> DataFrame:
    """Read all rows a stream has appended to the table, even if the table currently points at a restored copy."""
    return warehouse.spark.read.schema(warehouse.describe(table).columns).parquet(
        warehouse.path(table, _APPENDED)
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its error if it failed. An interrupt stops the query."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_partial_aggregate(
    warehouse: Warehouse,
    parts: str,
    partial_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Write a batch's partial aggregate, compacting it with earlier partitions when it completes a tier.

    The partition value, ``first_batch``, is the first batch ID that the result covers.
    """
    batch_span = 1
    while (batch_id + 1) % (batch_span * PARTS_PER_FOLD) == 0:
        batch_span *= PARTS_PER_FOLD
    first_batch_id = batch_id + 1 - batch_span
    compacted_partitions = []
    if batch_span > 1:
        compacted_partitions = [
            value
            for value in warehouse.describe(parts).partitions
            if int(value) >= first_batch_id
        ]
        existing_df = (
            warehouse.read(parts)
            .filter(f"first_batch >= {first_batch_id}")
            .drop("first_batch")
        )
        partial_df = combine(partial_df.unionByName(existing_df)).select(
            *partial_df.columns
        )
    output_df = partial_df.withColumn("first_batch", F.lit(first_batch_id).cast("long"))
    warehouse.replace_partitions(
        parts,
        output_df,
        "first_batch",
        compacted_partitions,
        progress={"batch_id": batch_id},
    )


def _deduplicate_arrow_batches(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    Unlike a batch query, a stream shuffles every row before dropping duplicates, so all duplicates of a hot key
    would otherwise be sent to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                keys.group_by(key, use_threads=False)
                .aggregate([("_row", "min")])["_row_min"]
                .to_numpy()
            )

    return rows.mapInArrow(deduplicate, rows.schema)


def _create_stream_writer(
    warehouse: Warehouse, table: str, rows: DataFrame, follow: bool
) -> DataStreamWriter:
    if warehouse.exists(table) and not has_checkpoint(warehouse, table):
        raise LakeError(
            f"{table} has rows but no read positions; a stream would count its input again"
        )
    trigger = {"processingTime": POLL_INTERVAL} if follow else {"availableNow": True}
    return rows.writeStream.option(
        "checkpointLocation", warehouse.path(table, _CHECKPOINT_FOLDER)
    ).trigger(**trigger)
