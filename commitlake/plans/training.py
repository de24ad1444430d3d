"""Merge classifier lifecycle: training, batch scoring, monitoring and retraining."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from commitlake.concurrency import parallel_map, run_concurrently
from commitlake.functions.times import utc_ntz_literal
from commitlake.lake import RAW_TABLE, Lake
from commitlake.ml.classifier import ForestSettings, MergeClassifier, TrainingSet
from commitlake.ml.evaluation import CONFUSION, confusion, with_metrics
from commitlake.ml.monitoring import retraining_triggers
from commitlake.ml.split import TrainTestSplit, stratified_split
from commitlake.ml.tracking import Run, tracked_run
from commitlake.operators.features import (
    LABEL_COLUMN,
    build_author_lookup,
    author_statistics,
    build_feature_matrix,
)
from commitlake.operators.runs import PROMOTION_MARGIN
from commitlake.operators.skew import repartition_for_parallelism
from commitlake.plans.modelling import build_features
from commitlake.plans.stage_log import log, stage
from commitlake.scratch import materialize
from commitlake.sources.tables import create_local_df

EXPERIMENT_NAME = "commit-analysis"
PREDICTIONS_TABLE = "analytics.merge_predictions"
# Lookback window on load time that defines recent commits for retraining and drift detection.
RECENT_WINDOW = timedelta(days=30)

COMPARISON_SCHEMA = """
    model STRING, train_size BIGINT, test_size BIGINT, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT,
    test_f1 DOUBLE, in_service BOOLEAN"""


@dataclass(frozen=True)
class Training:
    """Training result: the tracked run, the test set confusion matrix and the saved model version."""

    run: Run
    confusion: dict[str, int]
    version: int


def is_recent(now: datetime) -> Column:
    """Return a predicate for commits loaded at or after ``now`` minus 30 days, with no upper bound."""
    return F.col("loaded_at") >= utc_ntz_literal(now - RECENT_WINDOW)


def build_features_and_author_stats(
    lake: Lake, source_table: str = RAW_TABLE
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the feature table from ``source_table`` and return it with the materialized author statistics."""
    author_lookup = build_author_lookup(
        author_statistics(lake.warehouse.read(source_table))
    )
    return (
        build_features(lake.warehouse, [source_table], author_lookup),
        author_lookup.rows,
    )


@stage("Model Training")
def train(
    lake: Lake,
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    experiment: str = EXPERIMENT_NAME,
    upload_to: str | None = None,
    authors: DataFrame | None = None,
    on_start: Callable[[Run], None] | None = None,
) -> Training | None:
    """Fit and evaluate a random forest on an 80/20 train/test split, track the run and promote the model.

    Returns None if the label is missing or has only one class. ``upload_to`` is a directory for an extra copy of
    the model. Author features are computed over the whole table, so there is slight leakage from the test set.
    Author statistics are saved with the model, and are recomputed unless passed as ``authors``. ``on_start`` is
    called once the run is recorded, before the model is fitted.
    """
    if LABEL_COLUMN not in features.columns:
        log.warning("Training skipped: the features have no label %s", LABEL_COLUMN)
        return None
    split = stratified_split(build_feature_matrix(features))
    training_set = TrainingSet.of(split.train)
    if not training_set.has_both_classes:
        log.warning("Training skipped: the rows have only one class")
        return None

    parameters = {
        "model_type": "RandomForestClassifier",
        "n_estimators": settings.n_estimators,
        "max_depth": settings.max_depth,
        "random_state": settings.random_state,
        "n_features": len(training_set.scaler.features),
        "train_size": split.train_size,
        "test_size": split.test_size,
    }
    authors = author_statistics(features) if authors is None else authors
    with tracked_run(lake.warehouse, experiment, parameters) as run:
        if on_start:
            on_start(run)
        model = MergeClassifier.fit(training_set, settings)
        (run.metrics, confusion_counts), version = run_concurrently(
            lake.spark,
            lambda: _evaluate(model, split),
            lambda: lake.models.save(model, authors, run.run_uuid),
        )
        lake.models.promote(version)

    results = [
        *run.metrics.items(),
        *(
            (f"importance of {name}", importance)
            for name, importance in model.importances()
        ),
    ]
    log.info(
        "Model Training Results\n%s",
        "\n".join(f"  {name}: {value:.4f}" for name, value in results),
    )
    if upload_to:
        try:
            model.save(lake.spark, f"{upload_to}/{run.run_uuid}")
        except (OSError, Py4JJavaError, PySparkException) as error:
            log.warning(
                "The model is in service, but its upload to %s failed: %s",
                upload_to,
                error,
            )
    return Training(run, confusion_counts, version)


def fit_version(
    lake: Lake, features: DataFrame, settings: ForestSettings = ForestSettings()
) -> int | None:
    """Fit a random forest on all rows and save it unpromoted. Return its version, or None if a class is missing."""
    training_set = TrainingSet.of(materialize(build_feature_matrix(features)))
    if not training_set.has_both_classes:
        log.warning("Nothing fitted: the rows have only one class")
        return None
    return lake.models.save(
        MergeClassifier.fit(training_set, settings), author_statistics(features)
    )


@stage("Model Deployment")
def deploy(
    lake: Lake, features: DataFrame, settings: ForestSettings = ForestSettings()
) -> int | None:
    """Run ``fit_version`` and promote the resulting version, if any."""
    version = fit_version(lake, features, settings)
    if version:
        lake.models.promote(version)
    return version


@stage("Batch Scoring")
def predict(lake: Lake, features: DataFrame, version: int | None = None) -> DataFrame:
    """Score a stored feature table with a saved model (the serving model by default) and write the predictions."""
    scored_df = lake.models.load(version).score(
        build_feature_matrix(
            repartition_for_parallelism(features), "commit_sha", "loaded_at"
        )
    )
    return lake.warehouse.replace(
        PREDICTIONS_TABLE,
        scored_df.select(
            "commit_sha", "loaded_at", LABEL_COLUMN, "probability", "prediction"
        ),
    )


@stage("Model Monitoring")
def monitor(lake: Lake, features: DataFrame, now: datetime) -> DataFrame:
    """Score a stored feature table with the serving model and evaluate the retraining triggers."""
    scored_df = lake.models.load().score(
        build_feature_matrix(repartition_for_parallelism(features), "loaded_at")
    )
    return retraining_triggers(materialize(scored_df), is_recent(now))


@stage("Model Retraining")
def retrain(
    lake: Lake,
    features: DataFrame,
    now: datetime,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a challenger on recent commits and promote it if its F1 gain exceeds ``PROMOTION_MARGIN``.

    The challenger and the serving model are evaluated on the same recent test set. The challenger is always
    saved, and a replaced model is retained for rollback. Returns one row per model, or an empty DataFrame if
    the recent training set is missing a class.
    """
    current_model = lake.models.load()
    split = stratified_split(build_feature_matrix(features.filter(is_recent(now))))
    training_set = TrainingSet.of(split.train)
    if not training_set.has_both_classes:
        log.warning("Retraining skipped: the recent rows have only one class")
        return create_local_df(lake.spark, [], COMPARISON_SCHEMA)
    challenger_model = MergeClassifier.fit(training_set, settings)
    version = lake.models.save(challenger_model, author_statistics(features))

    def evaluate_on_test_set(model: MergeClassifier) -> Row:
        metrics_df = with_metrics(confusion(model.score(split.test)))
        return metrics_df.select(
            F.lit(model.train_size), F.lit(split.test_size), *CONFUSION, "weighted_f1"
        ).first()

    current_metrics, challenger_metrics = parallel_map(
        lake.spark, evaluate_on_test_set, [current_model, challenger_model]
    )
    log.info(
        "The challenger's F1 is %.4f, against %.4f in service",
        challenger_metrics.weighted_f1,
        current_metrics.weighted_f1,
    )
    promoted = (
        challenger_metrics.weighted_f1 > current_metrics.weighted_f1 + PROMOTION_MARGIN
    )
    if promoted:
        lake.models.promote(version)
    return create_local_df(
        lake.spark,
        [
            ("current", *current_metrics, not promoted),
            ("challenger", *challenger_metrics, promoted),
        ],
        COMPARISON_SCHEMA,
    )


def _evaluate(
    model: MergeClassifier, split: TrainTestSplit
) -> tuple[dict[str, float], dict[str, int]]:
    """Compute the run metrics and test set confusion matrix in a single pass over the split."""
    metrics_by_split = {
        row.split: row
        for row in with_metrics(
            confusion(model.score(split.rows), by=["split"])
        ).collect()
    }
    test_metrics = metrics_by_split["test"]
    metrics = {
        "train_accuracy": metrics_by_split["train"].accuracy,
        "test_accuracy": test_metrics.accuracy,
        "test_precision": test_metrics.weighted_precision,
        "test_recall": test_metrics.weighted_recall,
        "test_f1": test_metrics.weighted_f1,
    }
    return metrics, {name: test_metrics[name] for name in CONFUSION}
