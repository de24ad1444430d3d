"""Skew-resistant lookup joins that use broadcasting and salting without changing the result."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.scratch import materialize, materialize_with_count

# Target number of joined rows per salt bucket. A key gets at most MAX_SALT_BUCKETS buckets.
ROWS_PER_SLICE = 2_000
MAX_SALT_BUCKETS = 16_384
# The list of salted keys is broadcast, so it is limited to the most frequent ones. Any key left out is joined
# unsalted and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# A join that fans out to more than this many rows per input row needs more tasks than the input scan has.
MAX_GROWTH_FACTOR = 8


class LookupTable:
    """A lookup table with a flat schema, materialized and sized once, that joins to other DataFrames on ``keys``.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast, so the left side is not shuffled.
    Otherwise, hot keys are salted and their lookup rows are replicated to each salt bucket.

    Two optional SQL expressions on ``rows`` provide per-key statistics: ``load`` is the key's row count on the
    left side and ``repeats`` is its row count in the lookup. Without ``load``, the left side's keys are counted
    in an extra pass. Both affect only performance, never the result.

    With ``broadcast_busiest``, an oversized lookup still broadcasts as many of its hottest keys as fit. The left
    side is then scanned twice, but only rows with the remaining keys are shuffled. This pays off for wide,
    materialized inputs.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        load: str | None = None,
        repeats: str = "1",
        broadcast_busiest: bool = False,
    ):
        self._keys = list(keys)
        self._knows_load = load is not None
        with_stats = rows.selectExpr(
            "*", f"double({load or 1}) AS _load", f"{repeats} AS _repeats"
        )
        too_large = f"sum({_row_size_sql(rows)}) > {broadcast_limit(rows.sparkSession)}"
        high_fanout = f"sum(_load) > {MAX_GROWTH_FACTOR} * sum(_load / _repeats)"
        self._weighed, self._needs_shuffle = materialize_with_count(
            with_stats, f"int({too_large} OR {high_fanout})"
        )
        self.rows = self._weighed.drop("_load", "_repeats")
        self._busiest = (
            self._busiest_rows() if broadcast_busiest and self._needs_shuffle else None
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole lookup is broadcast, so joining it requires no shuffle."""
        return not self._needs_shuffle

    def attach_to(
        self, rows: DataFrame, salt: Sequence[Column | str] = (), how: str = "left"
    ) -> DataFrame:
        """Join the lookup to ``rows``, whose columns come first. ``how`` is "left" or "inner".

        ``salt`` optionally lists columns that are mostly unique within a key, which avoids a sort during salting.
        """
        columns = [
            *rows.columns,
            *(column for column in self.rows.columns if column not in self._keys),
        ]
        if not self._needs_shuffle:
            return rows.join(F.broadcast(self.rows), self._keys, how).select(*columns)

        if self._busiest is None:
            return self._join_in_slices(rows, salt, how).select(*columns)
        broadcast_joined = rows.join(F.broadcast(self._busiest), self._keys).select(
            *columns
        )
        remaining = rows.join(
            F.broadcast(self._busiest.select(*self._keys)), self._keys, "left_anti"
        )
        return broadcast_joined.union(
            self._join_in_slices(remaining, salt, how).select(*columns)
        )

    def _busiest_rows(self) -> DataFrame | None:
        """Return all lookup rows for the hottest keys that fit within the broadcast threshold, or None if none fit."""
        remaining_bytes = broadcast_limit(self.rows.sparkSession)
        min_load_bin = None
        if remaining_bytes <= 0:
            return None
        # Log-scale bins (four per doubling of the load) keep the histogram small regardless of key cardinality.
        agg_exprs = (
            "floor(4 * log2(max(_load))) AS _grade",
            f"sum({_row_size_sql(self.rows)}) AS _bytes",
        )
        key_stats = self._weighed.groupBy(*self._keys).agg(
            *map(F.expr, agg_exprs), F.max("_repeats").alias("_repeats")
        )
        key_stats = key_stats.filter(
            f"_grade IS NOT NULL AND _repeats <= {MAX_GROWTH_FACTOR}"
        )
        for load_bin, bin_bytes in sorted(
            key_stats.groupBy("_grade").sum("_bytes").collect(), reverse=True
        ):
            if bin_bytes > remaining_bytes:
                break
            remaining_bytes = remaining_bytes - bin_bytes
            min_load_bin = load_bin
        if min_load_bin is None:
            return None
        broadcast_keys = key_stats.filter(f"_grade >= {min_load_bin}").select(
            *self._keys
        )
        return materialize(
            self.rows.join(F.broadcast(broadcast_keys), self._keys, "left_semi")
        )

    def _join_in_slices(
        self, rows: DataFrame, salt: Sequence[Column | str], how: str
    ) -> DataFrame:
        hot_keys = F.broadcast(self._hot_keys(rows))

        def with_bucket_count(df: DataFrame) -> DataFrame:
            hashed = df.withColumn("_key_hash", F.xxhash64(*self._keys))
            return hashed.join(hot_keys, "_key_hash", "left").fillna(1, "_slices")

        # Null keys never match, but they still have to be salted to avoid skew.
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in self._keys)
        salted = _assign_salt_buckets(
            with_bucket_count(rows).withColumn(
                "_slices", F.expr(f"if({has_null_key}, {MAX_SALT_BUCKETS}, _slices)")
            ),
            salt,
        )
        replicated = with_bucket_count(self.rows).withColumn(
            "_slice", F.expr("explode(sequence(0, _slices - 1))")
        )
        # Force a sort-merge join; otherwise Spark could still broadcast the lookup based on its compressed file size.
        return salted.join(replicated.hint("merge"), [*self._keys, "_slice"], how)

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return the salt bucket count (``_slices``) for each hot key. Keys can be long, so they are hashed."""
        key_hash = F.xxhash64(*self._keys).alias("_key_hash")
        if self._knows_load:
            loads = self._weighed.filter(f"_load * _repeats > {ROWS_PER_SLICE}")
        else:
            loads = rows.withColumn("_load", F.lit(1))
        bucket_count = F.expr(
            f"int(least(ceil(sum(_load) / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})) AS _slices"
        )
        hot_keys = loads.groupBy(key_hash).agg(bucket_count).filter("_slices > 1")
        return materialize(hot_keys.orderBy(F.desc("_slices")).limit(MAX_HOT_KEYS))


def position_salt() -> list[Column]:
    """Return a salt that separates even exact duplicates. Only safe on direct file scans, which keep their order on retry."""
    return [F.monotonically_increasing_id()]


def _assign_salt_buckets(rows: DataFrame, salt: Sequence[Column | str]) -> DataFrame:
    """Assign each row a salt bucket ``_slice`` in ``[0, _slices)``, deterministically across task retries.

    Exact duplicates differ only by position. A retried task may receive its rows in a different order, so they
    are sorted before positions are assigned. With a ``salt``, duplicates are only spread as far as in the input.
    """
    if salt:
        salt_value = F.hash(*salt, F.spark_partition_id())
    else:
        row_hash = F.when(F.col("_slices") > 1, F.xxhash64(*rows.columns))
        rows = rows.withColumn("_digest", row_hash).sortWithinPartitions("_digest")
        salt_value = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    return rows.withColumn("_slice", F.pmod(salt_value, F.col("_slices")).cast("int"))


def _row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes, assuming a flat schema."""
    string_sizes = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return " + ".join([f"{16 * len(rows.columns)}L", *string_sizes])


def broadcast_limit(spark: SparkSession) -> int:
    """Parse the session's broadcast threshold (e.g. ``10MB``) into bytes. Negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgt]?)", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
