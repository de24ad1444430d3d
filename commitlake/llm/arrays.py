"""Helpers for the array code that runs inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all values of several half-open ranges: the number of the range, and the value."""
    lengths = stops - starts
    ranges = np.repeat(np.arange(len(starts)), lengths)
    return (
        ranges,
        np.arange(len(ranges)) + (starts - lengths_to_offsets(lengths)[:-1])[ranges],
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that cost at most ``limit`` each. A dearer row is a run of its own."""
    spent, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(spent, spent[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The position of each value among the ``known`` ones, or -1."""
    return pc.index_in(values, value_set=known).fill_null(-1).to_numpy()


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part`` divided by a count, and 0 where both are 0."""
    return part / np.maximum(whole, 1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of equal length as the fields of one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of equal length as one column of lists of doubles, with an element from each."""
    matrix = np.column_stack(columns).astype(np.float64)
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(columns)), matrix.ravel()
    )
