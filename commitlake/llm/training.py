"""Bounded training samples for document classifiers."""

from typing import NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.documents import deduplicate_by_key
from commitlake.scratch import materialize, materialize_with_count

MAX_LABELS = 20_000


class LabelledSample(NamedTuple):
    """Materialized ``rows`` of ``text``, ``label`` and their hash (``draw``), with total and positive row counts."""

    rows: DataFrame
    size: int
    positives: int

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        max_labels: int,
        seed: int,
    ) -> Self:
        """Sample the first ``max_labels`` labels, ordered by a seeded hash of ``doc_id``, and join in their texts.

        Labels other than 0 or 1, and labels with a null id or no matching document, are dropped. Null text is
        treated as empty. For duplicate ids, the first row by text and label is kept. Duplicate texts are kept once
        per label so that a heavily duplicated text does not dominate the sample.
        """
        valid = labels.filter(F.col(label_col).isin(0, 1)).select(
            "doc_id", F.col(label_col).cast("double").alias("label")
        )
        sampled = (
            valid.dropna()
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "label")
            .limit(max_labels)
        )
        texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text").join(
            F.broadcast(sampled), "doc_id"
        )
        unique_docs = deduplicate_by_key(texts, "doc_id", "text", "label")
        hashed_df = unique_docs.select(
            "text", "label", F.xxhash64(F.lit(seed), "text", "label").alias("draw")
        )
        deduped_df = deduplicate_by_key(hashed_df, "draw", "text")
        sample_df, counts = materialize_with_count(
            deduped_df, "array(count(*), count_if(label = 1))"
        )
        return cls(sample_df, *counts)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.size

    @property
    def base_rate(self) -> float:
        """The positive rate, with Laplace smoothing so that it is never 0 or 1."""
        return (self.positives + 1) / (self.size + 2)

    def vectors(self, feature_array: Column) -> DataFrame:
        """Return ``draw``, ``label`` and ``feature_array`` as both an array (``values``) and a vector (``features``).

        MLlib results depend on partitioning and row order, so the sample is sorted into a single partition. This is
        safe because the sample is bounded, and it makes the model reproducible across clusters.
        """
        features_df = materialize(
            self.rows.select("draw", "label", feature_array.alias("values"))
        )
        return (
            features_df.coalesce(1)
            .sortWithinPartitions("draw")
            .withColumn("features", array_to_vector("values"))
        )
