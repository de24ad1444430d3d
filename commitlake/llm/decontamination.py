"""Detect benchmark passages in training text, including passages with word substitutions.

A spaced seed is a mask such as ``11011``: words at the 1 positions are hashed and words at the 0 positions are
ignored. Seed hashes from every benchmark position are joined with those from every corpus position, and each hit
is verified by comparing the surrounding words. Matching ignores case, punctuation and whitespace.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.arrays import (
    expand_ranges,
    lookup_indices,
    slice_by_cost,
    to_struct_array,
)
from commitlake.llm.documents import with_row_struct, document_key
from commitlake.llm.words import (
    Words,
    byte_class,
    normalize_texts,
    split_words,
    text_udf,
)
from commitlake.operators.skew import running_sum
from commitlake.scratch import materialize, materialize_with_count

# The benchmark is broadcast in blocks of this many text bytes plus at most one item, with one corpus scan per block.
# A block's index uses about 15 times as much memory as its text.
BLOCK_BYTES = 8 << 20
_HITS_PER_BATCH = 50_000
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
# Fibonacci hashing constant (2^64 divided by the golden ratio): an odd number with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OVERLAPS_TYPE = "ARRAY<STRUCT<first_word: BIGINT, last_word: BIGINT, item_id: {}, item_word: BIGINT, equal_words: BIGINT>>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed ``masks`` guaranteed to find every overlap: ``window`` words with at most ``substitutions`` mismatches.

    Positions past the end of a text count as mismatches. An item too short to meet this threshold must match exactly
    and in full. Items with fewer than ``min_item_words`` words are too short to indicate contamination and are ignored.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "1011111",
        "1110111",
        "110011011",
        "1101000111",
        "1110100101",
    )
    min_item_words: int = 8

    def __post_init__(self) -> None:
        bitmasks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if all(
                any(bitmask >> pos & 1 for pos in mismatches) for bitmask in bitmasks
            ):
                raise ValueError(
                    f"The masks can miss {self.substitutions} substitutions in {self.window} words"
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"No mask fits into an item of {self.min_item_words} words"
            )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``overlaps`` with the benchmark ``text``, sorted by position.

    Each overlap contains its zero-based ``first_word`` and ``last_word`` in the document, the ``item_id``, its start
    offset in the item (``item_word``) and the number of matching words (``equal_words``).

    Null and empty texts on either side never match, and long texts are not truncated. Null ids are preserved.
    Rows with the same id and text are deduplicated. If several items match a passage, all are listed. An empty
    corpus returns no rows, and an empty benchmark produces no overlaps. Other columns are ignored regardless of name.
    """
    overlap_type = _OVERLAPS_TYPE.format(dict(benchmark.dtypes)["item_id"])

    def search_block(block: DataFrame) -> DataFrame:
        overlaps = text_udf(_SeedIndex(block.toArrow(), seeds).overlaps, overlap_type)(
            "text"
        )
        return materialize(documents.select(document_key(), overlaps.alias("overlaps")))

    block_overlaps = reduce(
        DataFrame.union, map(search_block, _split_benchmark(benchmark, block_bytes))
    )
    merged_overlaps = F.sort_array(F.flatten(F.collect_set("overlaps"))).alias(
        "overlaps"
    )
    return (
        block_overlaps.groupBy("document")
        .agg(merged_overlaps)
        .select("document.doc_id", "overlaps")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no overlap as defined by ``find_overlaps``, preserving duplicates and all columns.

    The search of a text stops at its first overlap. The first benchmark block is applied as a filter, so it needs no
    shuffle regardless of how many rows are contaminated. Matches from the remaining blocks are materialized as
    document keys and removed with a single anti join.
    """

    def is_contaminated(block: DataFrame) -> Column:
        return text_udf(_SeedIndex(block.toArrow(), seeds).leaks, "BOOLEAN")("text")

    first_block, *rest = _split_benchmark(benchmark, block_bytes)
    filtered = documents.filter(~is_contaminated(first_block))
    if not rest:
        return filtered
    # Materialize so that each task holds one index at a time and Spark knows whether the keys can be broadcast.
    matches = (
        materialize(
            documents.filter(is_contaminated(block)).select(document_key()).distinct()
        )
        for block in rest
    )
    contaminated_keys = reduce(DataFrame.union, matches)
    return (
        with_row_struct(filtered, document_key())
        .join(contaminated_keys, "document", "left_anti")
        .select("row.*")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into size-bounded blocks. Always returns at least one block, which may be empty."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    offsets = running_sum(
        items, {"start": F.octet_length("text")}, [], ["item_id"], include_current=False
    )
    items, last_block = materialize_with_count(
        offsets.selectExpr("*", f"start div {block_bytes} AS block"), "max(block)"
    )
    return [items.filter(f"block = {block}") for block in range(last_block + 1)]


class _PaddedWordArray:
    """Word ids of multiple texts in one flat array, padded so that no window spans two texts."""

    def __init__(self, words: Words, word_ids: np.ndarray, padding: int, filler: int):
        self.starts = words.offsets[:-1] + padding * np.arange(1, len(words.offsets))
        self.numbers = np.full(
            len(word_ids) + padding * len(words.offsets), filler, np.int32
        )
        self.numbers[np.arange(len(word_ids)) + padding * (words.owners + 1)] = word_ids

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def seeds(self, mask: str) -> np.ndarray:
        """Hash the words selected by the mask at every position where it fits."""
        word_ids = self.numbers.astype(np.uint64)
        hashes = np.full(len(word_ids) - len(mask) + 1, int(mask, 2) << 32, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hashes += word_ids[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes


class _SeedIndex:
    """Seed index for one benchmark block: the build side of the hash join, broadcast to every task."""

    def __init__(self, items: pa.Table, seeds: SpacedSeeds):
        self._seeds = seeds
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(
            normalize_texts(items["text"].combine_chunks()), _WORD_BYTES
        )
        self._vocabulary, word_ids = words.encode()
        # The corpus uses -1 for padding and out-of-vocabulary words, so pad with -2 to keep them from matching.
        self._tape = _PaddedWordArray(words, word_ids, seeds.window, filler=-2)
        self._needed = np.minimum(words.counts, seeds.window - seeds.substitutions)

        lengths = np.where(words.counts >= seeds.min_item_words, words.counts, 0)
        starts = self._tape.starts
        positions = [
            expand_ranges(starts, starts + np.maximum(lengths - len(mask) + 1, 0))[1]
            for mask in seeds.masks
        ]
        hashes = np.concatenate(
            [
                self._tape.seeds(mask)[pos]
                for mask, pos in zip(seeds.masks, positions, strict=True)
            ]
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.concatenate(positions)[order].astype(np.int32)
        # Bitmap of the hash prefixes in the index. This prefilter alone rejects most corpus seeds.
        prefix_bits = max(20, len(hashes).bit_length() + 2)
        self._shift = np.uint64(64 - prefix_bits)
        self._occurs = np.zeros(1 << prefix_bits, bool)
        self._occurs[hashes >> self._shift] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return whether each text overlaps a benchmark item."""
        corpus = self._tape_of(texts)
        contaminated = np.zeros(len(texts), bool)
        for hits in self._join(corpus, settled=contaminated):
            doc_pos, _ = self._verify(corpus, *hits)
            contaminated[corpus.text_at(doc_pos)] = True
        return pa.array(contaminated)

    def overlaps(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of overlaps for each text."""
        corpus = self._tape_of(texts)
        # Encode each matching word pair as one integer that sorts by alignment, then by document position.
        stride = len(corpus.numbers)
        verified = (
            self._verify(corpus, *hits)
            for hits in self._join(corpus, settled=np.zeros(len(texts), bool))
        )
        codes = [
            np.unique((item_pos - doc_pos) * stride + doc_pos)
            for doc_pos, item_pos in verified
        ]
        codes = np.unique(np.concatenate([np.empty(0, np.int64), *codes]))
        gap_threshold = self._seeds.substitutions + 2
        run_starts = np.flatnonzero(
            np.diff(codes, prepend=codes[:1] - gap_threshold) >= gap_threshold
        )
        run_lengths = np.diff(run_starts, append=len(codes))
        shifts, starts = np.divmod(codes[run_starts], stride)
        doc_idx = corpus.text_at(starts)
        item_idx = self._tape.text_at(starts + shifts)
        spans = to_struct_array(
            first_word=starts - corpus.starts[doc_idx],
            last_word=codes[run_starts + run_lengths - 1] % stride
            - corpus.starts[doc_idx],
            item_id=self._item_ids.take(item_idx),
            item_word=starts + shifts - self._tape.starts[item_idx],
            equal_words=run_lengths,
        )
        order = np.argsort(starts)
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_idx[order], np.arange(len(texts) + 1)),
            spans.take(order),
        )

    def _tape_of(self, texts: pa.Array) -> _PaddedWordArray:
        words = split_words(normalize_texts(texts), _WORD_BYTES)
        return _PaddedWordArray(
            words,
            lookup_indices(words.words, self._vocabulary),
            self._seeds.window,
            filler=-1,
        )

    def _join(
        self, corpus: _PaddedWordArray, settled: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (corpus position, benchmark position) pairs with the same seed hash.

        Texts that the caller marks as ``settled`` during iteration are skipped from then on. The first match of every
        position is yielded before any others, so a passage shared by many items is resolved by the first one.
        """
        for mask in self._seeds.masks:
            hashes = corpus.seeds(mask)
            positions = np.flatnonzero(
                self._occurs.take((hashes >> self._shift).view(np.int64))
            )
            start, stop = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            positions, start, stop = (
                values[start < stop] for values in (positions, start, stop)
            )
            for low, high in ((start, start + 1), (start + 1, stop)):
                pending = np.flatnonzero(
                    (low < high) & ~settled[corpus.text_at(positions)]
                )
                for chunk in slice_by_cost(
                    high[pending] - low[pending], _HITS_PER_BATCH
                ):
                    probe_idx, build_idx = expand_ranges(
                        low[pending[chunk]], high[pending[chunk]]
                    )
                    yield positions[pending[chunk]][probe_idx], self._places[build_idx]

    def _verify(
        self, corpus: _PaddedWordArray, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching words in every window around the hits that meets the match threshold."""
        window = self._seeds.window
        offsets = np.arange(1 - window, window)
        matches = (
            corpus.numbers[doc_pos[:, None] + offsets]
            == self._tape.numbers[item_pos[:, None] + offsets]
        )
        match_counts = sliding_window_view(matches, window, axis=1).sum(
            axis=2, dtype=np.int16
        )
        accepted = match_counts >= self._needed[self._tape.text_at(item_pos)][:, None]
        covered = np.zeros_like(matches)
        for start in range(window):
            covered[:, start : start + window] |= accepted[:, [start]]
        hits, columns = np.nonzero(matches & covered)
        return doc_pos[hits] + offsets[columns], item_pos[hits] + offsets[columns]
