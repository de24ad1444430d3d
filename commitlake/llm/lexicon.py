"""A lexicon of abusive words and prefixes, weighted by how reliably they predict toxicity in labelled texts."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.arrays import lookup_indices, to_list_array
from commitlake.llm.training import LabelledSample
from commitlake.llm.words import (
    Words,
    byte_class,
    normalize_texts,
    split_words,
    slice_text_batch,
)
from commitlake.sources.tables import create_local_df

# Common English, German, French and Spanish insults, used to seed the lexicon before training.
INSULTS = tuple("""
    asshole bastard bitch bullshit cretin dickhead dumbass fuck fucker fucking halfwit idiot idiots imbecile jackass
    moron morons scumbag shit shithead stupid twat wanker
    arschloch drecksau dummkopf mistkerl scheisse scheiße schwachkopf trottel vollidiot wichser
    abruti connard connasse crétin enfoiré imbécile merde salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
    """.split())
FOLDS = 5
MAX_TERMS = 100_000
MIN_WEIGHT = 0.1

# Words are looked up in full and by prefixes of these lengths, to match inflected forms.
_STEM_LENGTHS = range(3, 8)
# Within a text, a prefix is counted once per distinct word that starts with it, up to this cap.
_FORMS_PER_TEXT = 8
# Pseudocount of toxic texts for each seed insult. Enough clean texts can still outweigh this prior.
_PRIOR_COUNT = 30
# Z-score for the Wilson lower bound. It is conservative because, with many terms, some look toxic by chance.
_WILSON_Z = 3.0
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))
_WORD_BYTES = byte_class(rb"[0-9a-z@$!*._\-\x80-\xff]")
_REPEATED_LETTER_PATTERN = "|".join(
    f"{letter}{letter}{letter}+" for letter in string.ascii_lowercase
)
_OBFUSCATION_PATTERN = rf"\pL[013457@$!*]+\pL|^(\pL[._\-]){{2,}}\pL$|^[013457]\pL{{3}}|{_REPEATED_LETTER_PATTERN}"
_FOLD_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


def fold_number() -> Column:
    """Return the cross-validation fold of a ``LabelledSample`` row."""
    return F.pmod("draw", F.lit(FOLDS)).cast("int")


def normalize_words(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
    """Return the tokenized texts, the deobfuscated vocabulary, a mask of its obfuscated entries, and the word ids.

    Obfuscation covers leetspeak (``1d10t``), masking (``f*ck``), dotted letters and repeated letters (``stuuupid``).
    """
    words = split_words(normalize_texts(texts), _WORD_BYTES)
    vocabulary, word_ids = words.encode()
    vocabulary = pc.utf8_trim(vocabulary, "@$!*._-")
    is_obfuscated = pc.match_substring_regex(vocabulary, _OBFUSCATION_PATTERN)
    cleaned = pa.array(
        [_deobfuscate(word) for word in vocabulary.filter(is_obfuscated).to_pylist()],
        vocabulary.type,
    )
    return (
        words,
        pc.replace_with_mask(vocabulary, is_obfuscated, cleaned),
        np.asarray(is_obfuscated),
        word_ids,
    )


@dataclass(frozen=True)
class Lexicon:
    """``terms`` with ``weights`` in [0, 1]. Column ``k`` is trained with fold ``k`` held out, the last on all folds."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Build a lexicon from a table with ``term`` and ``weights`` columns."""
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, FOLDS + 1)
        )
        return cls(
            table["term"].combine_chunks().cast(pa.large_string()),
            np.where(weights >= MIN_WEIGHT, weights, 0),
        )

    def to_table(self) -> pa.Table:
        """Convert the lexicon to the table format read by ``from_table``."""
        return pa.table({"term": self.terms, "weights": to_list_array(self.weights.T)})

    def weigh(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's maximum weights across its exact and prefix matches."""
        idx = lookup_indices(_extract_terms(vocabulary), self.terms)
        weights = np.zeros((len(vocabulary), FOLDS + 1))
        np.maximum.at(
            weights,
            np.flatnonzero(idx >= 0) % max(len(vocabulary), 1),
            self.weights[idx[idx >= 0]],
        )
        return weights


def learn_lexicon(sample: LabelledSample, insults: Sequence[str] = INSULTS) -> Lexicon:
    """Count term occurrences in toxic and clean texts, and keep the top ``MAX_TERMS`` by weight for broadcasting."""
    schema = ", ".join(
        ["term STRING", *(f"{name} BIGINT" for name in _FOLD_COUNT_COLUMNS)]
    )
    partial_counts = sample.rows.select(
        "text", "label", fold_number().alias("fold")
    ).mapInArrow(_count_terms, schema)
    prior_rows = [(f"{word.lower()} ", _PRIOR_COUNT) for word in insults]
    priors = create_local_df(
        partial_counts.sparkSession, prior_rows, "term STRING, prior BIGINT"
    )
    totals = (
        partial_counts.unionByName(priors, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in [*_FOLD_COUNT_COLUMNS, "prior"]
            )
        )
    )
    candidates = _with_weights(totals, sample.base_rate).filter(
        f"array_max(weights) >= {MIN_WEIGHT}"
    )
    return Lexicon.from_table(
        candidates.orderBy(F.array_max("weights").desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _deobfuscate(word: str) -> str:
    letters = "".join(
        _LEETSPEAK_MAP.get(char, char) for char in word if char not in "._-"
    )
    return re.sub(r"(.)\1\1+", r"\1", letters)


def _extract_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all words with a trailing space as end-of-word marker, followed by their prefixes of each length."""
    padded = pc.binary_join_element_wise(
        vocabulary, *(pa.scalar(text, vocabulary.type) for text in ("", " "))
    )
    return pa.concat_arrays(
        [
            padded,
            *(pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS),
        ]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences by fold and label."""
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_text_batch(batch["text"])
    ):
        words, vocabulary, _, word_ids = normalize_words(rows["text"])
        if not len(vocabulary):
            continue
        terms = _extract_terms(vocabulary).cast(pa.string()).dictionary_encode()
        word_idx, text_idx = np.divmod(
            np.unique(word_ids * len(rows) + words.owners), len(rows)
        )
        word_term_ids = (
            terms.indices.to_numpy()
            .astype(np.int64)
            .reshape(-1, len(vocabulary))[:, word_idx]
        )
        pair_keys = np.sort(word_term_ids * len(rows) + text_idx, axis=None)
        # The (term, text) keys are sorted, so a key exceeds the cap if it equals the one _FORMS_PER_TEXT before it.
        within_cap = (
            pair_keys
            != np.concatenate([np.full(_FORMS_PER_TEXT, -1), pair_keys])[
                : len(pair_keys)
            ]
        )
        term_ids, row_idx = np.divmod(pair_keys[within_cap], len(rows))
        col_idx = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy().astype(
            np.int64
        )
        size = len(terms.dictionary)
        counts = np.bincount(
            col_idx[row_idx] * size + term_ids,
            minlength=len(_FOLD_COUNT_COLUMNS) * size,
        ).reshape(-1, size)
        yield pa.record_batch(
            [terms.dictionary, *counts], names=["term", *_FOLD_COUNT_COLUMNS]
        )


def _with_weights(totals: DataFrame, base_rate: float) -> DataFrame:
    """Compute ``weights`` per ``term``: how far the Wilson lower bound of its toxicity rate exceeds the base rate."""

    def compute_weight(held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        toxic = F.expr(
            " + ".join(["prior", *(f"toxic_{fold}" for fold in train_folds)])
        )
        clean = F.expr(" + ".join(f"clean_{fold}" for fold in train_folds))
        margin = _WILSON_Z * F.sqrt(
            F.zeroifnull(F.try_divide(toxic * clean, toxic + clean)) + _WILSON_Z**2 / 4
        )
        return (
            (toxic + _WILSON_Z**2 / 2 - margin) / (toxic + clean + _WILSON_Z**2)
            - base_rate
        ) / (1 - base_rate)

    return totals.select(
        "term", F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
    )
