"""Words and characters of many texts at once, computed on Arrow buffers without a Python object per word."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.llm.arrays import lengths_to_offsets, slice_by_cost

# A worker handles about this much text at a time, whatever the size of Spark's batches.
MAX_BATCH_BYTES = 2 << 20

CHARACTER_KINDS = (
    "capital",
    "other_letter",
    "digit",
    "space",
    "exclamation",
    "question",
    "punctuation",
    "symbol",
)
# Unicode counts these as punctuation, but prose has little use for them.
_SYMBOLS = "#%&*/@\\_[]{}"


def byte_class(pattern: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it matches a character class such as ``[a-z]``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts in reading order. Those of text ``i`` lie from ``offsets[i]`` to the next offset."""

    words: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's position among them."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def per_text(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Combine one value per word into one per text; 0 for a text without words."""
        filled = self.counts > 0
        combined = np.zeros(len(filled))
        combined[filled] = combine.reduceat(
            values, self.offsets[:-1][filled], dtype=np.float64
        )
        return combined


def split_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Split texts into the longest runs of the bytes of a ``byte_class``, which must hold all bytes beyond ASCII."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = in_word.take(data)
    # Whether the bytes on both sides of a position belong to one word.
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data[inside]
    )
    return Words(
        pa.LargeStringArray.from_buffers(len(starts), *buffers),
        np.searchsorted(starts, bounds),
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lower-cased texts in which every character beyond ASCII is part of a word.

    Other such characters become spaces. Chinese and Japanese are written without spaces, so each of their
    characters is set apart as a word.
    """
    pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\p{Nd}]"
    return pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 ")


def character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """How many characters of each of the ``CHARACTER_KINDS`` every text has."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    seen = np.bincount(points)
    kinds = np.zeros(len(seen), np.uint8)
    kinds[seen > 0] = [
        CHARACTER_KINDS.index(_classify_character(chr(point)))
        for point in np.flatnonzero(seen)
    ]
    width = len(CHARACTER_KINDS)
    cells = np.repeat(
        np.arange(len(texts)) * width, pc.utf8_length(texts).to_numpy()
    ) + kinds.take(points)
    counts = np.bincount(cells, minlength=len(texts) * width).reshape(-1, width)
    return dict(zip(CHARACTER_KINDS, counts.T, strict=True))


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of at most ``RUN_BYTES``, between texts. A longer text is a run of its own."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES)


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on runs of texts, null as empty, and of any further columns."""

    def in_runs(texts: pa.Array, *others: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                function(texts[run], *(other[run] for other in others))
                for run in slice_text_batch(texts)
            ]
        )

    in_runs.__name__ = function.__name__
    return F.arrow_udf(in_runs, return_type)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if character.isupper() else "other_letter"
    if character.isspace():
        return "space"
    if category[0] == "P" and character not in _SYMBOLS:
        return {"!": "exclamation", "?": "question"}.get(character, "punctuation")
    return "digit" if category[0] == "N" else "symbol"
