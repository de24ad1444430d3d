"""Language-agnostic text quality statistics: lengths, character class ratios and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from commitlake.llm.arrays import to_list_array, share
from commitlake.llm.words import (
    Words,
    byte_class,
    character_counts,
    split_words,
    text_udf,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "longest_word",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "vocabulary_growth",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "finished_line_share",
)

_NOT_SPACE = byte_class(rb"\S")
_NOT_LINE_FEED = byte_class(rb"[^\n]")
# Articles and prepositions are about this short in most languages, so word length can replace a stop word list.
_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as an array. All values are 0 for null or empty text."""
    return text_udf(_measure, "ARRAY<DOUBLE>")(text)


def _measure(texts: pa.Array) -> pa.Array:
    counts = character_counts(texts)
    letters = counts["capital"] + counts["other_letter"]
    non_space = sum(counts.values()) - counts["space"]
    words = split_words(pc.utf8_lower(texts), _NOT_SPACE)
    lines = split_words(texts, _NOT_LINE_FEED)
    vocabulary, word_ids = words.encode()
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    has_letter = np.asarray(pc.match_substring_regex(vocabulary, r"\pL"))[word_ids]
    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[words.offsets[:-1][words.counts > 0]] = len(vocabulary)
    distinct_words, mode_counts = _distinct_and_mode_counts(words, word_ids)
    distinct_bigrams, _ = _distinct_and_mode_counts(
        words, prev_word_ids * len(vocabulary) + word_ids
    )
    distinct_lines, _ = _distinct_and_mode_counts(lines, lines.encode()[1])
    ends_sentence = np.asarray(
        pc.match_substring_regex(lines.words, r"""[.!?。]["')”]?\s*$""")
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return share(words.per_text(values), words.counts)

    stats = {
        "words": words.counts,
        "mean_word_length": mean_per_word(lengths),
        "longest_word": words.per_text(lengths, np.maximum),
        "words_per_line": share(words.counts, lines.counts),
        "letter_share": share(letters, non_space),
        "capital_share": share(counts["capital"], letters),
        **{
            f"{kind}_share": share(counts[kind], non_space)
            for kind in ("digit", "punctuation", "exclamation", "symbol")
        },
        "short_word_share": mean_per_word(has_letter & (lengths <= _SHORT_WORD_LENGTH)),
        "letterless_word_share": mean_per_word(~has_letter),
        # Herdan's C, which is far less sensitive to text length than the type-token ratio.
        "vocabulary_growth": np.log1p(distinct_words)
        / np.log1p(np.maximum(words.counts, 1)),
        "commonest_word_share": share(mode_counts, words.counts),
        "doubled_word_share": mean_per_word(word_ids == prev_word_ids),
        "repeated_pair_share": share(words.counts - distinct_bigrams, words.counts),
        "repeated_line_share": share(lines.counts - distinct_lines, lines.counts),
        "finished_line_share": share(lines.per_text(ends_sentence), lines.counts),
    }
    return to_list_array([stats[name] for name in STATISTICS])


def _distinct_and_mode_counts(
    tokens: Words, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ``token_ids`` and the count of the most frequent one for each text."""
    vocab_size = token_ids.max(initial=0) + 1
    keys, frequencies = np.unique(
        tokens.owners * vocab_size + token_ids, return_counts=True
    )
    mode_counts = np.zeros(len(tokens.counts), np.int64)
    np.maximum.at(mode_counts, keys // vocab_size, frequencies)
    return np.bincount(keys // vocab_size, minlength=len(mode_counts)), mode_counts
