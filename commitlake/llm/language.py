"""Language identification by word frequencies, backing off to progressively shorter character n-grams for unseen words.

Implements the method from Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification".
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lookup_indices,
    share,
    to_struct_array,
)
from commitlake.llm.words import (
    byte_class,
    normalize_texts,
    split_words,
    slice_text_batch,
    text_udf,
)
from commitlake.scratch import materialize
from commitlake.sources.files import Folder
from commitlake.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Below this score, the other languages combined are more likely than the top language.
MIN_SCORE = 0.5
# Cap on the effective word count in a score. Using the full word count would saturate nearly every score at 1.
_SCORED_WORDS = 3
# Backoff level for whole words. Every other level is an n-gram length.
_WORDS = 0
# Smoothing: a feature unseen in a language is treated as this many times rarer than the rarest in any language.
_UNSEEN_PENALTY = 4
_FREQUENCY_SCHEMA = "lang STRING, level INT, feature STRING, frequency DOUBLE"
_WORD_BYTES = byte_class(rb"[a-z\x80-\xff]")


@dataclass(frozen=True)
class LanguageModel:
    """Word and character n-gram ``frequencies`` per language, with ``languages`` ordered most common first."""

    languages: list[str]
    frequencies: pa.Table

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        documents_per_language: int = 5_000,
        max_ngram_length: int = 4,
        max_entries: int = 1_000_000,
    ) -> Self:
        """Train on the ``text`` and ``lang`` columns, skipping rows where either is null.

        Each language is hash-sampled to about ``documents_per_language`` rows. The model is broadcast, so it keeps
        only the highest frequencies, up to ``max_entries`` split evenly across languages and levels. Features that
        tie at the cutoff are all dropped. Duplicate rows are each counted.
        """
        labelled = documents.filter("text IS NOT NULL AND lang IS NOT NULL")
        doc_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang names more than {MAX_LANGUAGES} languages"
            )
        if not doc_counts:
            return cls(
                [],
                create_local_df(
                    documents.sparkSession, [], _FREQUENCY_SCHEMA
                ).toArrow(),
            )
        languages = [lang for lang, _ in doc_counts]
        levels = [_WORDS, *range(max_ngram_length, 0, -1)]
        rates = F.map_from_arrays(
            F.lit(languages),
            F.lit([documents_per_language / count for _, count in doc_counts]),
        )
        sample = labelled.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
            < rates[F.col("lang")]
        )
        limit = max_entries // (len(languages) * len(levels))
        return cls(
            languages, _top_feature_frequencies(_count_features(sample, levels), limit)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        folder = Folder(spark, path)
        return cls(
            folder.read_json("languages.json"),
            spark.read.parquet(folder / "frequencies").toArrow(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        folder = Folder(spark, path)
        spark.createDataFrame(self.frequencies).write.parquet(folder / "frequencies")
        folder.create_json("languages.json", self.languages)

    def identify(self, text: Column) -> Column:
        """Return a struct with the predicted ``lang`` and a confidence ``score`` between 0 and 1.

        Words seen in any language are scored by their frequencies. Out-of-vocabulary words use the mean over their
        known n-grams, at the longest length that has a match. The score is the top language's probability given a
        few average words, multiplied by the fraction of words that could be scored. It is therefore low for evenly
        mixed text and 0 for an unknown script.

        Long texts are not truncated, and ties go to the more common language. Returns ``und`` with score 0 if the
        text is null or has no letters, or if the model is empty.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        ngram_lengths = sorted(
            set(self.frequencies["level"].unique().to_pylist()) - {_WORDS}, reverse=True
        )
        levels = [
            _BackoffLevel.of(level, self.frequencies, self.languages)
            for level in (_WORDS, *ngram_lengths)
        ]
        return text_udf(
            _LanguageScorer(self.languages, levels).identify,
            "lang STRING, score DOUBLE",
        )(text)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Texts that are null, empty or have no letters are dropped. The filter depends only on the text, so duplicate rows
    get the same result and no shuffle is needed. All columns are preserved regardless of names or nulls. If the
    model is empty and ``languages`` is not set, every text containing a letter is kept.
    """
    if not model.languages and languages is None:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify(F.col("text"))
    allowed_languages = model.languages if languages is None else list(languages)
    return documents.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


@dataclass(frozen=True)
class _BackoffLevel:
    """One level's features in CSR layout. Feature ``i`` starts at ``offsets[i]``, one entry per language with it."""

    level: int
    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    # Log ratio of each entry's frequency to that of an unseen feature.
    gains: np.ndarray

    @classmethod
    def of(cls, level: int, frequencies: pa.Table, languages: Sequence[str]) -> Self:
        entries = frequencies.filter(pc.equal(frequencies["level"], level)).sort_by(
            "feature"
        )
        features, counts = pc.value_counts(
            entries["feature"].cast(pa.large_string())
        ).flatten()
        frequency = entries["frequency"].to_numpy()
        gains = np.log(frequency * _UNSEEN_PENALTY / frequency.min(initial=1))
        language_ids = lookup_indices(
            entries["lang"].combine_chunks(), pa.array(languages, pa.string())
        )
        return cls(
            level, features, lengths_to_offsets(counts.to_numpy()), language_ids, gains
        )


@dataclass(frozen=True)
class _LanguageScorer:
    """Executor-side representation of the model, with ``levels`` in backoff order."""

    languages: list[str]
    levels: list[_BackoffLevel]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and score for each text."""
        words = split_words(normalize_texts(texts), _WORD_BYTES)
        vocabulary, word_ids = words.encode()
        gains = self._gains(vocabulary)
        scored_counts = words.per_text(gains.any(axis=0)[word_ids])
        mean_gains = share(
            np.stack([words.per_text(gain[word_ids]) for gain in gains]), scored_counts
        )
        odds = np.exp(
            (mean_gains - mean_gains.max(axis=0))
            * np.minimum(scored_counts, _SCORED_WORDS)
        )
        scores = share(scored_counts, words.counts) / odds.sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang=pc.if_else(
                has_letter,
                pa.array(self.languages).take(mean_gains.argmax(axis=0)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, scores, 0.0),
        )

    def _gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of log frequencies relative to an unseen feature."""
        gains = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.arange(len(vocabulary))
        for level in self.levels:
            word_idx, features = _extract_features(
                vocabulary.take(unscored), level.level
            )
            feature_ids = lookup_indices(features, level.features)
            word_idx = word_idx[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            match_idx, entry_idx = expand_ranges(
                level.offsets[feature_ids], level.offsets[feature_ids + 1]
            )
            flat_idx = np.ravel_multi_index(
                (level.languages[entry_idx], unscored[word_idx[match_idx]]), gains.shape
            )
            np.add.at(
                gains.ravel(),
                flat_idx,
                level.gains[entry_idx] / match_counts[word_idx[match_idx]],
            )
            unscored = unscored[match_counts == 0]
        return gains


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, pa.Array]:
    """Return source word indices and features (whole words or n-grams) for a level. Spaces mark word boundaries."""
    if level == _WORDS or not len(words):
        return np.arange(len(words)), words
    boundary, separator = (
        pa.scalar(text, words.type) for text in (" " if level > 1 else "", "")
    )
    padded = pc.binary_join_element_wise(boundary, words, boundary, separator)
    data = np.frombuffer(
        padded.buffers()[2], np.uint8, pc.sum(pc.binary_length(padded)).as_py()
    )
    # In UTF-8, every byte starts a character except continuation bytes (10xxxxxx).
    bounds = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    characters = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    word_idx, starts = expand_ranges(
        offsets[:-1], np.maximum(offsets[1:] - level + 1, offsets[:-1])
    )
    return word_idx, pc.binary_join_element_wise(
        *(characters.take(starts + i) for i in range(level)), separator
    )


def _count_features(sample: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Count occurrences (``uses``) by ``lang``, ``level`` and ``feature``."""

    def count_text_features(
        lang: pa.Scalar, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, word_ids = split_words(normalize_texts(texts), _WORD_BYTES).encode()
        for level in levels:
            word_idx, features = _extract_features(vocabulary, level)
            encoded = features.cast(pa.string()).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), np.bincount(word_ids)[word_idx]
            ).astype(np.int64)
            columns = [
                pa.repeat(lang, len(counts)),
                np.full(len(counts), level, np.int32),
                encoded.dictionary,
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "level", "feature", "uses"])

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_text_batch(texts):
                    yield from count_text_features(lang, texts[chunk])

    schema = "lang STRING, level INT, feature STRING, uses BIGINT"
    partial_counts = sample.select("lang", "text").mapInArrow(count_features, schema)
    return materialize(
        partial_counts.groupBy("lang", "level", "feature").agg(
            F.sum("uses").alias("uses")
        )
    )


def _top_feature_frequencies(counts: DataFrame, limit: int) -> pa.Table:
    """Return the relative ``frequency`` of up to ``limit`` top features per language and level.

    Cutoffs come from a histogram of the counts, which avoids sorting a whole language in one task. A histogram of
    n occurrences has fewer than sqrt(2n) buckets.
    """
    histogram = sorted(
        counts.groupBy("lang", "level", "uses").count().collect(), reverse=True
    )
    cutoffs = []
    for key, buckets in itertools.groupby(histogram, lambda bucket: bucket[:2]):
        occurrences, sizes = np.array([bucket[2:] for bucket in buckets]).T
        cutoffs.append(
            (
                *key,
                int(occurrences[sizes.cumsum() > limit].max(initial=0)),
                int(occurrences @ sizes),
            )
        )
    schema = "lang STRING, level INT, too_rare BIGINT, total BIGINT"
    joined = counts.join(
        F.broadcast(create_local_df(counts.sparkSession, cutoffs, schema)),
        ["lang", "level"],
    )
    return (
        joined.filter("uses > too_rare")
        .selectExpr("lang", "level", "feature", "uses / total AS frequency")
        .toArrow()
    )
