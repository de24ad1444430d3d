"""A seeded two-pass shuffle of a corpus into shards of equal row counts, using only built-in Spark functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from commitlake.llm.documents import with_row_struct, row_hash
from commitlake.operators.skew import number_duplicates, running_sum

# Each task holds one bucket in memory and needs about four times the bucket size in heap.
BUCKET_BYTES = 32 << 20
# Memory overhead per row and per array element, excluding their contents.
_ROW_BYTES, _ELEMENT_BYTES = 256, 8
# Skew threshold: rows with the same id go to the same bucket unless there are more than this many.
_ROWS_PER_ID = 100
# Limit on skewed ids inlined in the query plan, most frequent first. Any other id has under one in this many rows.
_MAX_SKEWED_IDS = 10_000


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle all rows uniformly and split them into ``num_shards`` shards whose row counts differ by at most one.

    Adds ``shard`` and ``slot``, the zero-based position within the shard. The first pass partitions the rows by a
    seeded hash into buckets of about ``bucket_bytes`` each. The second shuffles every bucket in memory with
    Fisher-Yates. The order depends only on the rows and the arguments, not on the partitioning or the cluster.

    Every row is preserved unchanged, including null, empty and long values. Duplicate rows each get their own slot,
    and ties on the id are broken by content. Empty input returns no rows. Existing ``shard`` and ``slot`` columns
    are replaced; all other columns are preserved, regardless of name.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_bytes = _ROW_BYTES + _estimate_size_bytes(F.col("row"), documents.schema)
    total_rows, total_bytes = (
        with_row_struct(documents)
        .agg(F.count("*"), F.zeroifnull(F.sum(row_bytes)))
        .first()
    )
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    bucketed = _with_random_keys(documents, seed).select(
        F.pmod("draw", F.lit(num_buckets)).cast("int").alias("bucket"),
        F.struct(F.struct("draw", row_hash()).alias("arrival"), "row").alias("entry"),
    )
    bucket_counts = bucketed.groupBy("bucket").count()
    offsets = running_sum(
        bucket_counts, {"first": F.col("count")}, [], ["bucket"], include_current=False
    ).drop("count")
    # Union each bucket's start offset in as an extra row to avoid a join.
    grouped = (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.max("first").alias("first"), F.collect_list("entry").alias("entries"))
    )

    def shuffle_bucket(entries: Column) -> Column:
        permutation = fisher_yates(
            F.size(entries), lambda step: F.xxhash64(F.lit(seed), "bucket", step)
        )
        return F.transform(permutation, lambda index: entries[index]["row"])

    # Sort first, because the order in which a task receives its rows is non-deterministic.
    sorted_entries = F.array_sort("entries", _compare_by_arrival)
    shuffled = grouped.select(
        "first",
        F.posexplode(_bind_once(sorted_entries, shuffle_bucket)).alias("place", "row"),
    )
    shard_sql = f"((first + place) * {num_shards} div {max(total_rows, 1)})"
    slot_sql = f"first + place - ({shard_sql} * {total_rows} + {num_shards - 1}) div {num_shards}"
    cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("shard", "slot")
    ]
    return shuffled.select(
        *cols, F.expr(f"int({shard_sql}) AS shard"), F.expr(f"{slot_sql} AS slot")
    )


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to the new directory ``path``, and read it back.

    Each shard is a partition directory ``shard=N``. Reading its files in name order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        documents.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .to(sharded.schema.toNullable())
    )


def fisher_yates(size: Column, random_fn: Callable[[Column], Column]) -> Column:
    """Return a Fisher-Yates permutation of ``range(size)``, using ``random_fn`` to draw an integer for each step.

    Step ``i``, in descending order, swaps positions ``i`` and ``random_fn(i) mod (i + 1)``. Spark arrays are
    immutable and a copy per swap would be quadratic, so the swaps are traced instead. Each swap makes two accesses:
    access ``2i`` to the random position and ``2i + 1`` to position ``i``. An access reads the value that the last
    swap into that position read from its own position, or the original value if there was no such swap. Pointer
    doubling resolves these links in O(n log n) time.
    """
    steps = F.sequence(F.lit(0), size - 1)

    def get_accesses(step: Column) -> Column:
        positions = F.pmod(random_fn(step), step + 1).cast("int"), step
        return F.array(
            *(
                F.struct(
                    positions[side].alias("place"), (2 * step + side).alias("touch")
                )
                for side in (0, 1)
            )
        )

    def build_links(sorted_accesses: Column) -> Column:
        def link_to_source(access: Column, index: Column) -> Column:
            prev = F.get(sorted_accesses, index + 1)
            source = F.when(
                prev["place"] == access["place"], prev["touch"].bitwiseOR(1)
            ).otherwise(access["touch"])
            return F.struct(
                access["touch"], source.alias("source"), access["place"].alias("place")
            )

        return F.sort_array(F.transform(sorted_accesses, link_to_source))

    def resolve_links(links: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(size))),
            links["source"],
            lambda sources, _: F.transform(sources, lambda source: sources[source]),
            lambda roots: F.transform(
                steps, lambda step: links[roots[2 * step]]["place"]
            ),
        )

    return _bind_once(
        _bind_once(
            F.sort_array(F.flatten(F.transform(steps, get_accesses))), build_links
        ),
        resolve_links,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it for every element."""
    return F.transform(F.array(value), func)[0]


def _compare_by_arrival(left: Column, right: Column) -> Column:
    return (
        F.when(left["arrival"] < right["arrival"], -1)
        .when(left["arrival"] > right["arrival"], 1)
        .otherwise(0)
    )


def _with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Pair each ``row`` with a uniform key ``draw``, hashed from the id so buckets are counted without reading text."""
    rows = with_row_struct(documents, F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    hot_keys = rows.groupBy("draw").count().filter(f"count > {_ROWS_PER_ID}")
    is_hot = F.col("draw").isin(
        [
            row.draw
            for row in hot_keys.orderBy(F.desc("count"), "draw").take(_MAX_SKEWED_IDS)
        ]
    )
    salted = number_duplicates(rows.filter(is_hot), "copy").select(
        F.xxhash64("draw", row_hash(), "copy"), "row"
    )
    return rows.filter(~is_hot).union(salted)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Recursively estimate the in-memory size of the strings, binaries, arrays and maps in ``value``."""
    size = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            size += F.octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                size,
            )
        case ArrayType(elementType=element_type):
            size = F.aggregate(
                value,
                size,
                lambda acc, x: acc
                + _ELEMENT_BYTES
                + _estimate_size_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            size = _estimate_size_bytes(
                F.map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
    return F.coalesce(size, F.lit(0))
