"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm.arrays import expand_ranges, lookup_indices, to_list_array, share
from commitlake.llm.lexicon import (
    FOLDS,
    INSULTS,
    MIN_WEIGHT,
    Lexicon,
    fold_number,
    learn_lexicon,
    normalize_words,
)
from commitlake.llm.training import MAX_LABELS, LabelledSample
from commitlake.llm.words import Words, character_counts, text_udf
from commitlake.sources.files import Folder

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = tuple("""
    you your yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre vos
    tú te ti tus usted ustedes vosotros
    """.split())
# An insult within this many words of a second-person word is considered targeted.
CONTEXT_WINDOW_WORDS = 5
# Minimum lexicon weight for each of the three confidence tiers.
TIERS = {"suspect": MIN_WEIGHT, "likely": 0.35, "certain": 0.65}
# Smoothing term added to the word count in damped densities, so a single match cannot flag a very short text.
# Raw counts are not used as features because any long text accumulates matches by chance.
DAMPING_WORDS = 100
FEATURES = (
    *(f"{tier}_{metric}" for tier in TIERS for metric in ("density", "damped_density")),
    "weighted_density",
    "second_person_density",
    "aimed_density",
    "capital_share",
    "exclamation_share",
    "question_share",
    "symbol_share",
    "disguised_density",
    "disguised_hit_density",
)


def toxicity_features(
    text: Column, lexicon: Lexicon, fold: Column | None = None
) -> Column:
    """Compute ``FEATURES`` over the full text as an array. In training, pass ``fold`` to use out-of-fold weights."""

    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        words, vocabulary, is_obfuscated, word_ids = normalize_words(texts)
        weights = lexicon.weigh(vocabulary)[word_ids, folds.to_numpy()[words.owners]]
        is_second_person = (
            lookup_indices(vocabulary, pa.array(SECOND_PERSON, vocabulary.type)) >= 0
        )[word_ids]
        match_counts = {
            tier: words.per_text(weights >= threshold)
            for tier, threshold in TIERS.items()
        }
        char_counts = character_counts(texts)
        non_space = sum(char_counts.values()) - char_counts["space"]

        def density(values: np.ndarray) -> np.ndarray:
            return share(words.per_text(values), words.counts)

        features = {
            **{
                f"{tier}_density": share(match_counts[tier], words.counts)
                for tier in TIERS
            },
            **{
                f"{tier}_damped_density": match_counts[tier]
                / (words.counts + DAMPING_WORDS)
                for tier in TIERS
            },
            "weighted_density": density(weights**2),
            "second_person_density": density(is_second_person),
            "aimed_density": density(
                weights * _is_near_marked_word(words, is_second_person)
            ),
            "capital_share": share(
                char_counts["capital"],
                char_counts["capital"] + char_counts["other_letter"],
            ),
            **{
                f"{kind}_share": share(char_counts[kind], non_space)
                for kind in ("exclamation", "question", "symbol")
            },
            "disguised_density": density(is_obfuscated[word_ids]),
            "disguised_hit_density": density(weights * is_obfuscated[word_ids]),
        }
        return to_list_array([features[name] for name in FEATURES])

    return text_udf(compute_features, "ARRAY<DOUBLE>")(
        text, F.lit(FOLDS) if fold is None else fold
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and a calibration model, or only a ``base_rate`` if training data was insufficient."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_labels: int = MAX_LABELS,
        insults: Sequence[str] = INSULTS,
        iterations: int = 20,
        max_depth: int = 3,
        seed: int = 42,
    ) -> Self:
        """Fit the model on at most ``max_labels`` labelled documents; see ``LabelledSample.draw``.

        The lexicon is seeded with ``insults`` and extended from the corpus. Training features use out-of-fold
        lexicon weights to avoid target leakage. One fold is held out from the trees for calibration. If either
        class is missing, every text is scored with the positive rate, or 0 if the sample is empty.
        """
        sample = LabelledSample.draw(documents, labels, label_col, max_labels, seed)
        baseline = cls(sample.positives / max(sample.size, 1))
        if not sample.has_both_classes:
            return baseline
        lexicon = learn_lexicon(sample, insults)
        features_df = sample.vectors(
            toxicity_features(F.col("text"), lexicon, fold_number())
        )
        train_df = features_df.filter(fold_number() != 0)
        holdout_df = features_df.filter(fold_number() == 0)
        if train_df.isEmpty():
            return baseline
        gbt = GBTClassifier(
            maxIter=iterations, maxDepth=max_depth, stepSize=0.3, maxBins=256, seed=seed
        ).fit(train_df)
        # Points on the identity line keep scores close to the raw probability where holdout data is sparse.
        identity_df = features_df.sparkSession.range(0, 11, 1, 1).selectExpr(
            "id / 10 AS raw_score", "id / 10 AS label"
        )
        calibration_df = (
            _with_raw_score(holdout_df, gbt)
            .select(identity_df.columns)
            .union(identity_df)
        )
        calibration = IsotonicRegression(
            featuresCol="raw_score", predictionCol="score"
        ).fit(calibration_df)
        return cls(baseline.base_rate, lexicon, gbt, calibration)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        folder = Folder(spark, path)
        if not folder.exists("trees"):
            return cls(folder.read_json("base_rate.json"))
        return cls(
            folder.read_json("base_rate.json"),
            Lexicon.from_table(spark.read.parquet(folder / "lexicon").toArrow()),
            GBTClassificationModel.read().session(spark).load(folder / "trees"),
            IsotonicRegressionModel.read().session(spark).load(folder / "calibration"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        folder = Folder(spark, path)
        if self.trees is not None:
            spark.createDataFrame(self.lexicon.to_table()).write.parquet(
                folder / "lexicon"
            )
            self.trees.write().session(spark).save(folder / "trees")
            self.calibration.write().session(spark).save(folder / "calibration")
        folder.create_json("base_rate.json", self.base_rate)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and calibrated toxicity ``score`` between 0 and 1.

        Null and empty texts have all-zero features and get the same score. Long texts are not truncated. The score
        depends only on the text, so duplicates score identically, and null ids are preserved. Empty input returns
        no rows. Extra columns are ignored, regardless of their names. No shuffle is required.
        """
        if self.trees is None:
            return documents.select("doc_id", F.lit(self.base_rate).alias("score"))
        features = array_to_vector(
            toxicity_features(F.col("text"), self.lexicon)
        ).alias("features")
        scored_df = _with_raw_score(documents.select("doc_id", features), self.trees)
        return self.calibration.transform(scored_df).select("doc_id", "score")


def _with_raw_score(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    return model.transform(df).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )


def _is_near_marked_word(words: Words, is_marked: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``CONTEXT_WINDOW_WORDS`` of a marked word in the same text."""
    positions = np.flatnonzero(is_marked)
    text_idx = words.owners[positions]
    starts = np.maximum(positions - CONTEXT_WINDOW_WORDS, words.offsets[text_idx])
    mask = np.zeros(len(is_marked), bool)
    mask[
        expand_ranges(
            starts,
            np.minimum(
                positions + CONTEXT_WINDOW_WORDS + 1, words.offsets[text_idx + 1]
            ),
        )[1]
    ] = True
    return mask
