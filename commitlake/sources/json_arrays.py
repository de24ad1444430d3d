"""Chunk files that each hold one JSON array into many small arrays, so that no task has to load a whole file.

A task that starts mid-file cannot tell whether it is inside a string, or at what nesting depth. A first pass therefore
counts the quotes and brackets in every input split, and a second chunks the text at top-level commas. No JSON is
parsed here: a file is well-formed if all its chunks are and, when it has several, none is empty.
"""

import codecs
import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from commitlake.scratch import materialize

CHUNK_BYTES = 4_096

# A file may be one long line, so use a record delimiter that every document contains.
_SEPARATOR = b"}"
_QUOTE, _COMMA, _OPEN, _CLOSE = 1, 2, 3, 4
_TOKEN_KIND_BY_CHAR = {
    '"': _QUOTE,
    ",": _COMMA,
    "[": _OPEN,
    "{": _OPEN,
    "]": _CLOSE,
    "}": _CLOSE,
}
_TOKEN_KIND_BY_BYTE = bytes(
    _TOKEN_KIND_BY_CHAR.get(chr(byte), 0) for byte in range(256)
)
# Change in nesting depth, indexed by token kind.
_DEPTH_DELTAS = np.array([0, 0, 0, 1, -1])

_SPLIT_STATS_SCHEMA = "file LONG, start LONG, size LONG, quotes LONG, rise LONG, quoted_rise LONG, opens BOOLEAN"
_PARTS_SCHEMA = "file LONG, start LONG, first LONG, text BINARY, closed BOOLEAN"

# Identifies an input split by its file path hash and starting byte offset.
FileSplit = tuple[int, int]


def read_array_chunks(
    spark: SparkSession, paths: list[str], metadata_col: Column
) -> DataFrame:
    """Read each file's elements as small JSON arrays in ``text``, with ``metadata_col`` derived from its ``_metadata``.

    ``start`` is the offset of the split in which a chunk begins. Elements are numbered consecutively within a split,
    and ``first`` is the index of a chunk's first element. Files that are truncated or clearly not arrays yield no rows.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .select(file_id, "length", metadata_col)
    )
    fragments_df = spark.read.text(paths, lineSep=_SEPARATOR.decode()).select(
        file_id,
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary"),
    )
    # Collects only one row per split and one per file.
    split_stats = fragments_df.mapInArrow(
        _compute_split_stats, _SPLIT_STATS_SCHEMA
    ).collect()
    file_sizes = dict(files_df.select("file", "length").collect())
    parts_df = materialize(
        fragments_df.mapInArrow(
            partial(
                _chunk_splits, states=_compute_initial_states(split_stats, file_sizes)
            ),
            _PARTS_SCHEMA,
        )
    )

    is_complete = F.expr("closed AND first > 0")
    preceding_window = "PARTITION BY file ORDER BY start, first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    reassembled_df = (
        parts_df.filter(~is_complete)
        .selectExpr("*", f"count_if(closed) OVER ({preceding_window}) AS element")
        .groupBy("file", "element")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, first, string(text) AS text))) AS parts"
            )
        )
        .selectExpr(
            "file", "parts[0].start", "parts[0].first", "array_join(parts.text, '')"
        )
    )
    chunks_df = (
        parts_df.filter(is_complete)
        .selectExpr("file", "start", "first", "string(text) AS text")
        .union(reassembled_df)
    )
    return chunks_df.join(F.broadcast(files_df), "file").drop("file", "length")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, bytes]]:
    """Yield the text of a task's splits in order, reassembled from one batch of fragments at a time."""
    previous_split = None
    for batch in filter(len, batches):
        file_ids, starts, fragments = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
            )
            + 1
        )
        for begin, end in itertools.pairwise([0, *boundaries, len(batch)]):
            split = int(file_ids[begin]), int(starts[begin])
            is_file_start = split != previous_split and not starts[begin]
            yield split, (b"" if is_file_start else _SEPARATOR) + _SEPARATOR.join(
                fragments[begin:end]
            )
            previous_split = split


def _find_structural_tokens(
    block: bytes, quote_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the offsets, kinds and in-string mask of quotes, commas and brackets, plus the running quote count."""
    masked_block = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    kinds = np.frombuffer(masked_block.translate(_TOKEN_KIND_BY_BYTE), np.uint8)
    offsets = np.flatnonzero(kinds != 0)
    is_quote = kinds[offsets] == _QUOTE
    return (
        offsets,
        kinds[offsets],
        (quote_count + is_quote.cumsum()) & 1 == 1,
        quote_count + int(is_quote.sum()),
    )


def _compute_split_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each split's byte size, quote count, and net depth change if it starts outside or inside a string."""
    for (file_id, start), blocks in itertools.groupby(
        _iter_blocks(batches), itemgetter(0)
    ):
        stats = {
            "file": file_id,
            "start": start,
            "size": 0,
            "quotes": 0,
            "rise": 0,
            "quoted_rise": 0,
        }
        for _, block in blocks:
            _, kinds, in_string, stats["quotes"] = _find_structural_tokens(
                block, stats["quotes"]
            )
            stats["size"] += len(block)
            stats["rise"] += int(_DEPTH_DELTAS[kinds[~in_string]].sum())
            stats["quoted_rise"] += int(_DEPTH_DELTAS[kinds[in_string]].sum())
            stats.setdefault(
                "opens", block.lstrip(codecs.BOM_UTF8).lstrip().startswith(b"[")
            )
        yield pa.RecordBatch.from_pylist([stats])


def _compute_initial_states(
    split_stats: Sequence[Row], file_sizes: Mapping[int, int]
) -> dict[FileSplit, tuple[int, int]]:
    """Return each split's initial quote count and nesting depth, for files that open an array and are balanced."""
    states = {}
    for file_id, group in itertools.groupby(sorted(split_stats), itemgetter(0)):
        splits, quote_count, depth, file_states = list(group), 0, 0, {}
        for split in splits:
            file_states[file_id, split.start] = quote_count, depth
            depth += split.quoted_rise if quote_count % 2 else split.rise
            quote_count += split.quotes
        # The reader drops a byte order mark, which is harmless, and a trailing separator, which no valid array has.
        dropped_bytes = file_sizes[file_id] - sum(split.size for split in splits)
        if (
            splits[0].opens
            and depth == quote_count % 2 == 0
            and dropped_bytes in (0, len(codecs.BOM_UTF8))
        ):
            states |= file_states
    return states


def _chunk_splits(
    batches: Iterator[pa.RecordBatch], states: Mapping[FileSplit, tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Chunk splits at top-level commas, which become brackets. Only a split's first and last parts can be incomplete."""
    for (file_id, start), blocks in itertools.groupby(
        _iter_blocks(batches), itemgetter(0)
    ):
        if (file_id, 0) not in states:
            continue
        if (file_id, start) not in states:
            raise RuntimeError(
                "A JSON file was split in two different ways while it was read; read it again"
            )
        (quote_count, depth), element_index, remainder = states[file_id, start], 0, b""
        for _, block in blocks:
            offsets, kinds, in_string, quote_count = _find_structural_tokens(
                block, quote_count
            )
            deltas = np.where(in_string, 0, _DEPTH_DELTAS[kinds])
            commas = offsets[
                (kinds == _COMMA) & ~in_string & (depth + deltas.cumsum() == 1)
            ]
            depth += int(deltas.sum())
            if not len(commas):
                remainder += block
                continue
            boundary_indices = np.union1d(
                np.unique(commas // CHUNK_BYTES, return_index=True)[1],
                [len(commas) - 1],
            )
            boundaries = commas[boundary_indices].tolist()
            inner_chunks = [
                b"[%b]" % block[left + 1 : right]
                for left, right in itertools.pairwise(boundaries)
            ]
            first_indices = [
                element_index,
                *(element_index + 1 + boundary_indices[:-1]).tolist(),
            ]
            yield _parts(
                file_id,
                start,
                first_indices,
                [remainder + block[: boundaries[0]] + b"]", *inner_chunks],
                closed=True,
            )
            element_index = element_index + len(commas)
            remainder = b"[" + block[boundaries[-1] + 1 :]
        yield _parts(file_id, start, [element_index], [remainder], closed=False)


def _parts(
    file_id: int, start: int, first_indices: list[int], texts: list[bytes], closed: bool
) -> pa.RecordBatch:
    repeat = partial(np.full, len(texts))
    columns = {
        "file": repeat(file_id),
        "start": repeat(start),
        "first": first_indices,
        "text": texts,
        "closed": repeat(closed),
    }
    return pa.RecordBatch.from_pydict(columns)
