"""Exact, deterministic stratified train/test split that never sorts a class or moves it into a single task."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.features import LABEL_COLUMN
from commitlake.operators.skew import repartition_for_parallelism, number_duplicates
from commitlake.scratch import materialize

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Column holding a pseudo-random key that identifies each row, even among exact duplicates.
RANDOM_KEY_COLUMN = "_draw"
# Bit width of the random key. Each histogram pass resolves the next 12 bits of a class's cutoff.
_RANDOM_KEY_BITS = 60
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class TrainTestSplit:
    """Materialized rows with ``RANDOM_KEY_COLUMN`` and a ``split`` column ('train' or 'test'), plus both set sizes."""

    drawn: DataFrame
    train_size: int
    test_size: int

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, repartitioned for scoring."""
        return repartition_for_parallelism(self.drawn.drop(RANDOM_KEY_COLUMN))

    @property
    def train(self) -> DataFrame:
        """The training rows, including the random key used to partition them during fitting."""
        return self.drawn.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def stratified_split(
    df: DataFrame,
    label_column: str = LABEL_COLUMN,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out exactly ``test_fraction`` of the rows, rounded up, stratified by the integer ``label_column``.

    Random keys are derived from row values, so the split does not depend on row order or partitioning.
    Within each class, the rows with the lowest keys form the test set.
    """
    keyed_df = materialize(with_random_keys(df, seed))
    shift = _RANDOM_KEY_BITS - _BITS_PER_PASS
    histograms = _compute_class_histograms(keyed_df, label_column, shift)
    class_sizes = {
        label: sum(histogram.values()) for label, histogram in histograms.items()
    }
    remaining = allocate_test_rows(class_sizes, test_fraction)
    test_size = sum(remaining.values())

    # Assign whole buckets to the test set while they fit the class's quota, then subdivide the first that does not.
    cutoffs = dict.fromkeys(class_sizes, 0)
    while True:
        for label, histogram in histograms.items():
            for bucket in sorted(histogram):
                fits_quota = histogram[bucket] <= remaining[label]
                cutoffs[label] = (bucket + fits_quota) << shift
                if not fits_quota:
                    break
                remaining[label] -= histogram[bucket]
        boundary_filters = [
            f"({label_column} = {label} AND {RANDOM_KEY_COLUMN} >= {cutoff} AND {RANDOM_KEY_COLUMN} < {cutoff + (1 << shift)})"
            for label, cutoff in cutoffs.items()
            if remaining[label]
        ]
        if not boundary_filters:
            break
        if not shift:
            # Two rows have the same key exactly at a cutoff, so retry with another seed.
            return stratified_split(df, label_column, test_fraction, seed + 1)
        shift -= _BITS_PER_PASS
        histograms = _compute_class_histograms(
            keyed_df.filter(" OR ".join(boundary_filters)), label_column, shift
        )

    is_test = (
        " OR ".join(
            f"({label_column} = {label} AND {RANDOM_KEY_COLUMN} < {cutoff})"
            for label, cutoff in cutoffs.items()
        )
        or "false"
    )
    split_df = keyed_df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")
    return TrainTestSplit(split_df, sum(class_sizes.values()) - test_size, test_size)


def allocate_test_rows(
    class_sizes: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate test rows to classes proportionally, using the largest remainder method."""
    total = sum(class_sizes.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {
        label: Fraction(test_size * size, total)
        for label, size in sorted(class_sizes.items())
    }
    allocation = {label: math.floor(quota) for label, quota in quotas.items()}
    by_remainder = sorted(quotas, key=lambda label: quotas[label] % 1, reverse=True)
    for label in by_remainder[: test_size - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def with_random_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add ``RANDOM_KEY_COLUMN``, giving each duplicate of a row its own key."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in df.columns)
    random_key = F.expr(
        f"shiftrightunsigned(xxhash64({seed}, _copy, {hash_inputs}), {64 - _RANDOM_KEY_BITS})"
    )
    return number_duplicates(df, "_copy").select(
        *df.columns, random_key.alias(RANDOM_KEY_COLUMN)
    )


def _compute_class_histograms(
    keyed_df: DataFrame, label_column: str, shift: int
) -> dict[int, dict[int, int]]:
    """Count rows per class and random key bucket. Each class has at most 2^12 buckets, regardless of row count."""
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for label, bucket, count in (
        keyed_df.groupBy(label_column, F.shiftright(RANDOM_KEY_COLUMN, shift))
        .count()
        .collect()
    ):
        histograms[label][bucket] = count
    return histograms
