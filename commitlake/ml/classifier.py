"""The merge classifier: a standard scaler and a random forest over a feature matrix."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.ml.split import RANDOM_KEY_COLUMN
from commitlake.operators.features import LABEL_COLUMN, available_features
from commitlake.operators.skew import number_duplicates
from commitlake.sources.files import Folder

# A commit is predicted to be a merge above this probability.
DECISION_THRESHOLD = 0.5

# Training tasks hold their rows and per-tree weights in memory, and shuffle one histogram per tree node.
# The requested partition count is therefore adjusted when partitions would be too large or too small.
PARTITIONS = 8
_MIN_ROWS_PER_TASK = 1_000
# With 100 trees, a task reads about 1.5 KB per row at each tree level.
_MAX_ROWS_PER_TASK = 100_000
# Tells MLlib that there are two classes, which saves it a pass over the labels.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by mean and population standard deviation; constant features are only centred.

    In contrast, MLlib's scaler divides by the sample standard deviation and sets constant features to zero.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]

    def scaled(self) -> Column:
        """Return the standardized features as an array column."""
        return F.expr(f"array({', '.join(self.scaled_sql())})")

    def scaled_sql(self) -> list[str]:
        """Return a SQL expression for each standardized feature."""
        feature_stats = zip(self.features, self.means, self.deviations, strict=True)
        return [
            f"(({name} - {mean!r}d) / {stddev!r}d)"
            for name, mean, stddev in feature_stats
        ]


@dataclass(frozen=True)
class TrainingSet:
    """A feature matrix with statistics computed once and shared by every model fitted on it."""

    rows: DataFrame
    label: str
    scaler: Scaler
    size: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str = LABEL_COLUMN) -> Self:
        """Compute row counts and scaler statistics. Materialize ``df`` first, as fitting reads it several times."""
        feature_cols = available_features(df)

        def per_feature_sql(template: str) -> str:
            return (
                "array("
                + ", ".join(template.format(name) for name in feature_cols)
                + ")"
            )

        size, positives, means, stddevs = df.selectExpr(
            "count(*)",
            f"count_if({label_col} = 1)",
            per_feature_sql(
                "if(min({0}) < max({0}), avg({0}), coalesce(min({0}), 0d))"
            ),
            per_feature_sql("if(min({0}) < max({0}), stddev_pop({0}), 1d)"),
        ).first()
        return cls(df, label_col, Scaler(feature_cols, means, stddevs), size, positives)

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.positives < self.size

    def partition_count(self, requested: int) -> int:
        """Return the training partition count, based only on the row count and ``requested``, not on the cluster."""
        return max(
            min(requested, self.size // _MIN_ROWS_PER_TASK),
            self.size // _MAX_ROWS_PER_TASK + 1,
        )

    def vectors(self, partitions: int = PARTITIONS) -> DataFrame:
        """Return the ``features`` and ``label`` columns for an estimator.

        MLlib samples rows by position, so they are partitioned and sorted by value. This makes the model independent
        of input order and of whether a lost partition was recomputed. Duplicate rows are distinguished by the
        split's random key, or numbered if it is absent, to avoid skewing a single task.

        If the data needs more than the requested ``partitions``, rows are sorted by their features first. Adjacent
        rows then follow the same path through a tree, which makes aggregation at deep levels much cheaper.
        """
        df, key_cols = self.rows, [RANDOM_KEY_COLUMN]
        if RANDOM_KEY_COLUMN not in df.columns:
            df = number_duplicates(
                df.select(*self.scaler.features, self.label), "_copy"
            )
            key_cols = df.columns
        actual_partitions = self.partition_count(partitions)
        sort_cols = (
            [*self.scaler.features, *key_cols]
            if actual_partitions > partitions
            else key_cols
        )
        partitioned_df = df.repartition(
            actual_partitions, *key_cols
        ).sortWithinPartitions(*sort_cols)
        return partitioned_df.select(
            array_to_vector(self.scaler.scaled()).alias("features"),
            F.col(self.label)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, seed and number of training ``partitions``, which affects MLlib's sampling."""

    n_estimators: int = 100
    max_depth: int = 10
    random_state: int = 42
    partitions: int = PARTITIONS

    def estimator(self) -> RandomForestClassifier:
        """Build a random forest estimator that uses Gini impurity and considers sqrt(n) of the n features per node."""
        return RandomForestClassifier(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            seed=self.random_state,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class MergeClassifier:
    """A fitted random forest with its scaler and the row and partition counts used in training."""

    scaler: Scaler
    forest: RandomForestClassificationModel
    train_size: int
    partitions: int | None

    @classmethod
    def fit(
        cls, train_set: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> Self:
        """Fit a random forest. The training set must contain both classes."""
        if not train_set.has_both_classes:
            raise ValueError("A classifier needs training rows of both classes")
        forest = settings.estimator().fit(train_set.vectors(settings.partitions))
        return cls(
            train_set.scaler,
            forest,
            train_set.size,
            train_set.partition_count(settings.partitions),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        folder = Folder(spark, path)
        forest = (
            RandomForestClassificationModel.read()
            .session(spark)
            .load(folder / "forest")
        )
        metadata = folder.read_json("training.json")
        return cls(
            Scaler(**metadata["scaler"]),
            forest,
            metadata["size"],
            metadata.get("partitions"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and scaler to ``path``, which must not already contain a model."""
        folder = Folder(spark, path)
        self.forest.write().session(spark).save(folder / "forest")
        metadata = {
            "scaler": asdict(self.scaler),
            "size": self.train_size,
            "partitions": self.partitions,
        }
        folder.create_json("training.json", metadata)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the merge ``probability`` and ``prediction`` columns to a batch or streaming feature matrix."""
        return with_prediction(
            with_probability(df, self.scaler, self.forest, "probability")
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return normalized impurity-based feature importances in descending order."""
        pairs = zip(
            self.scaler.features,
            self.forest.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))


def with_probability(
    df: DataFrame,
    scaler: Scaler,
    model: ProbabilisticClassificationModel,
    output_col: str,
) -> DataFrame:
    """Add the positive class probability predicted by ``model`` as ``output_col``."""
    temp_cols = {model.featuresCol: "_inputs", model.probabilityCol: "_classes"}
    disabled_cols = {model.rawPredictionCol: "", model.predictionCol: ""}
    scored_df = model.transform(
        df.withColumn("_inputs", array_to_vector(scaler.scaled())),
        temp_cols | disabled_cols,
    )
    return scored_df.withColumn(output_col, vector_to_array(F.col("_classes"))[1]).drop(
        *temp_cols.values()
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` column by thresholding ``probability``."""
    return scored_df.withColumn(
        "prediction", (F.col("probability") > DECISION_THRESHOLD).cast("int")
    )


def empty_predictions(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the scoring output schema, for use when no model is available."""
    return with_prediction(
        df.limit(0).withColumn("probability", F.lit(None).cast("double"))
    )


def fit_and_score(
    train_set: TrainingSet, df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a random forest on ``train_set`` and score ``df``. Return no rows if ``train_set`` is missing a class."""
    if not train_set.has_both_classes:
        return empty_predictions(df)
    return MergeClassifier.fit(train_set, settings).score(df)
