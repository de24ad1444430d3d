"""Skew-resistant rankings, running aggregates and row numbering that stay exact and parallel on hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.scratch import materialize_with_count

# Maximum number of duplicates of a row that a single task numbers.
_COPIES_PER_TASK = 5_000


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, overall or per group, with a 1-based ``position`` column.

    Each task computes a local top N per group, and two further stages merge the partial results.
    """

    def rank_and_limit(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            f"position <= {limit}"
        )

    if not by:
        return rank_and_limit(df.orderBy(*order_by).limit(limit), [])
    # Spark only pushes a window group limit below the shuffle up to this threshold. Above it, rank per input partition.
    has_limit_pushdown = limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    salted_df = df.withColumn(
        "_part",
        tree_aggregation_key() if has_limit_pushdown else F.spark_partition_id(),
    )
    return rank_and_limit(rank_and_limit(salted_df, [*by, "_part"]), by).drop("_part")


def running_max(
    df: DataFrame,
    value_exprs: dict[str, Column],
    by: Sequence[str],
    order_by: Sequence[Column | str],
    include_current: bool = True,
) -> DataFrame:
    """Add the per-group running maximum of each of ``value_exprs``, which is null until the first value.

    A plain window would process each group in a single task. Instead, rows are range-partitioned into similarly sized
    blocks regardless of group boundaries. Each block is aggregated independently, then combined with the carry-over
    from preceding blocks. Ties in ``order_by`` are ordered arbitrarily. Existing columns of the same name are replaced.
    """
    return _running_aggregate(
        df, value_exprs, by, order_by, include_current, F.max, F.greatest
    )


def running_sum(
    df: DataFrame,
    value_exprs: dict[str, Column],
    by: Sequence[str],
    order_by: Sequence[Column | str],
    include_current: bool = True,
) -> DataFrame:
    """Add the per-group running sum of each of ``value_exprs``, starting at 0. See ``running_max``."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _running_aggregate(
        df, value_exprs, by, order_by, include_current, F.sum, null_safe_add
    )


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a 0-based index over the exact duplicates of each row.

    Duplicates are counted before the shuffle and then exploded again, with large counts split across tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    small_groups_df = counts_df.filter(f"_copies <= {_COPIES_PER_TASK}").selectExpr(
        "*", "0L AS _first"
    )
    skewed_df = counts_df.filter(f"_copies > {_COPIES_PER_TASK}").selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {_COPIES_PER_TASK}L)) AS _first"
    )
    num_tasks = df.sparkSession.sparkContext.defaultParallelism
    index = F.expr(
        f"explode(sequence(_first, least(_first + {_COPIES_PER_TASK}, _copies) - 1))"
    )
    return small_groups_df.union(
        skewed_df.repartition(num_tasks, *skewed_df.columns)
    ).select(*df.columns, index.alias(output_col))


def tree_aggregation_key() -> Column:
    """Return an extra grouping key for tree aggregation that limits the fan-in to 1,000 tasks.

    Without it, a single task would receive a partial result from every task that read the table.
    """
    return F.expr("spark_partition_id() div 1000")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame across all cores if its input splits would leave at least half idle.

    Intended for steps with a high per-row cost. Large inputs already have enough splits, so only small ones are shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def _assign_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Range-partition by ``order_by`` and return the rows with their ``_block`` ID, plus the highest block ID.

    The input partition ID breaks ties, so even duplicate rows can span several blocks. Spark resamples the
    range boundaries on every evaluation, so the result is materialized.
    """
    ranged_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
    return materialize_with_count(
        ranged_df.withColumn("_block", F.spark_partition_id()), "max(_block)"
    )


def _running_aggregate(
    df: DataFrame,
    value_exprs: dict[str, Column],
    by: Sequence[str],
    order_by: Sequence[Column | str],
    include_current: bool,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    blocks_df, max_block_id = _assign_range_blocks(
        df.withColumns(value_exprs), [*by, *order_by]
    )
    frame_end = Window.currentRow if include_current else -1
    block_window = (
        Window.partitionBy("_block", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_df = blocks_df.withColumns(
        {name: agg_fn(name).over(block_window) for name in value_exprs}
    )
    carry_values = dict.fromkeys(value_exprs, F.lit(None))
    if max_block_id:
        join_key = F.struct("_block", *by).alias("_piece")
        preceding_window = (
            Window.partitionBy(*by)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_aggs = F.struct(
            *(
                agg_fn(agg_fn(name)).over(preceding_window).alias(name)
                for name in value_exprs
            )
        )
        carry_df = blocks_df.groupBy("_block", *by).agg(
            preceding_aggs.alias("_before"),
            F.count("_block").over(preceding_window).alias("_earlier_blocks"),
        )
        # Only a block's first group can start in an earlier block, so at most one row per block is broadcast.
        broadcast_carry_df = F.broadcast(
            carry_df.filter("_earlier_blocks > 0").select(join_key, "_before")
        )
        running_df = running_df.select("*", join_key).join(
            broadcast_carry_df, "_piece", "left"
        )
        carry_values = {name: F.col("_before")[name] for name in value_exprs}
    other_cols = [name for name in df.columns if name not in value_exprs]
    return running_df.select(
        *other_cols,
        *(
            combine_fn(carry_values[name], F.col(name)).alias(name)
            for name in value_exprs
        ),
    )
