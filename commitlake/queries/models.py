"""Queries that train, apply and evaluate the merge classifier. Training returns no rows if a class is missing."""

from dataclasses import astuple
from datetime import UTC, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commitlake.functions.columns import flag
from commitlake.lake import Lake
from commitlake.ml import ensemble, evaluation, explain, monitoring, tracking, tuning
from commitlake.ml.classifier import (
    MergeClassifier,
    TrainingSet,
    fit_and_score,
    empty_predictions,
)
from commitlake.ml.split import TrainTestSplit, stratified_split
from commitlake.operators.cleaning import has_multiple_parents
from commitlake.operators.features import (
    LABEL_COLUMN,
    build_feature_matrix,
    merge_label,
)
from commitlake.plans import modelling, reports, rollout, training
from commitlake.queries.inputs import AS_OF, commits, features, create_lake_over_commits
from commitlake.scratch import materialize
from commitlake.sources.tables import create_local_df

_RECORDED_RUN_SCHEMA = """
    run_uuid STRING, experiment STRING, status STRING, n_estimators INT, max_depth INT, random_state INT,
    n_features INT, train_size BIGINT, test_size BIGINT, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT,
    train_accuracy DOUBLE, test_accuracy DOUBLE, test_precision DOUBLE, test_recall DOUBLE, test_f1 DOUBLE"""
_CANARY_SCHEMA = """
    commit_sha STRING, loaded_at TIMESTAMP_NTZ, model STRING, is_merge INT, probability DOUBLE, prediction INT,
    model_rows BIGINT, model_accuracy DOUBLE, model_f1 DOUBLE"""


def train_merge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, then train, evaluate, log and save the random forest. Return the logged run."""
    lake = create_lake_over_commits(spark, data_dir)
    features_df, author_stats = training.build_features_and_author_stats(lake)
    result = training.train(lake, features_df, authors=author_stats)
    schema = StructType.fromDDL(_RECORDED_RUN_SCHEMA)
    if result is None:
        return create_local_df(spark, [], schema)
    run = result.run
    values = {
        "run_uuid": run.run_uuid,
        "experiment": training.EXPERIMENT_NAME,
        "status": run.status,
    }
    values |= run.parameters | result.confusion | run.metrics
    return create_local_df(spark, [[values[name] for name in schema.names]], schema)


def ml_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the commits exactly 80/20 into training and test sets, stratified by label."""
    return stratified_split(
        commits(spark, data_dir).select("commit_sha", merge_label().alias(LABEL_COLUMN))
    ).rows


def ml_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of all rows using statistics from the training set only."""
    split = _build_train_test_split(spark, data_dir, "commit_sha")
    scaler = TrainingSet.of(split.train).scaler
    return split.rows.select(
        "commit_sha",
        LABEL_COLUMN,
        "split",
        F.array(*scaler.features).alias("features"),
        scaler.scaled().alias("scaled"),
    )


def ml_evaluate_keyword_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the keyword "merge" in a message predicts that a commit has multiple parents."""
    predictions = commits(spark, data_dir).select(
        flag(has_multiple_parents()).alias("truth"), merge_label().alias("prediction")
    )
    return evaluation.with_metrics(evaluation.confusion(predictions, "truth"))


def ml_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the trained random forest."""
    training_set = TrainingSet.of(_build_train_test_split(spark, data_dir).train)
    importances = (
        MergeClassifier.fit(training_set).importances()
        if training_set.has_both_classes
        else []
    )
    ranked = [
        (*importance, position)
        for position, importance in enumerate(importances, start=1)
    ]
    return create_local_df(
        spark, ranked, "feature STRING, importance DOUBLE, position INT"
    )


def ml_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's ROC curve on the test set to help choose a decision threshold."""
    split = _build_train_test_split(spark, data_dir)
    return evaluation.threshold_curve(
        fit_and_score(TrainingSet.of(split.train), split.test)
    )


def ml_train_on_parent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on the multiple-parents label instead of the keyword label, and score all rows."""
    label = "is_actual_merge"
    labelled = (
        features(spark, data_dir)
        .withColumn(label, flag(has_multiple_parents()))
        .drop(LABEL_COLUMN)
    )
    split = stratified_split(build_feature_matrix(labelled, "commit_sha", label), label)
    predictions = fit_and_score(TrainingSet.of(split.train, label), split.rows)
    return predictions.select("commit_sha", label, "split", "probability", "prediction")


def ml_voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows with a soft-voting ensemble of random forest, logistic regression and boosted trees."""
    split = _build_train_test_split(spark, data_dir, "commit_sha")
    predictions = ensemble.soft_vote(TrainingSet.of(split.train), split.rows)
    return predictions.select(
        "commit_sha",
        LABEL_COLUMN,
        "split",
        *ensemble.PROBABILITY_COLUMNS,
        "probability",
        "prediction"
    )


def ml_cross_validate_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest by repository, reporting performance on each held-out repository."""
    return tuning.validate_by_repository(
        build_feature_matrix(features(spark, data_dir), "source_repository")
    )


def ml_grid_search(
    spark: SparkSession, data_dir: str, grid: tuning.Grid = tuning.Grid()
) -> DataFrame:
    """Rank combinations of tree count, depth, minimum split size and class weight by five-fold cross-validated F1."""
    return tuning.grid_search(
        build_feature_matrix(features(spark, data_dir), "commit_sha"), grid
    )


def ml_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test metrics at increasing training set sizes to diagnose bias versus variance."""
    return tuning.learning_curve(_build_train_test_split(spark, data_dir))


def ml_errors_by_commit_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the random forest's test errors by commit style (merge, squash, rebase or direct) and bot flag."""
    segments = {"style": monitoring.commit_style(), "is_bot": monitoring.is_bot()}
    split = stratified_split(
        build_feature_matrix(features(spark, data_dir).withColumns(segments), *segments)
    )
    return monitoring.errors_by(
        fit_and_score(TrainingSet.of(split.train), split.test), *segments
    )


def ml_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the random forest's confidence distribution and calibration on the test set."""
    split = _build_train_test_split(spark, data_dir)
    return monitoring.calibration(
        fit_and_score(TrainingSet.of(split.train), split.test)
    )


def ml_explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the random forest's predicted probability for each commit with per-feature Shapley values."""
    split = _build_train_test_split(spark, data_dir, "commit_sha")
    return explain.fit_and_explain(
        TrainingSet.of(split.train),
        split.rows,
        keep=["commit_sha", LABEL_COLUMN, "split"],
    )


def ml_batch_predict(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Save and reload a model trained on all but the last 30 days, then write a prediction for every commit."""
    lake, features_df = _create_lake_with_model(spark, data_dir, now)
    predictions = (
        training.predict(lake, features_df)
        if lake.models.in_service
        else empty_predictions(features_df)
    )
    is_new = training.is_recent(now).alias("is_new")
    return predictions.select(
        "commit_sha", "loaded_at", is_new, LABEL_COLUMN, "probability", "prediction"
    )


def ml_daily_performance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Evaluate a model trained on older commits against each load from the last 30 days."""
    return monitoring.daily_performance(
        ml_batch_predict(spark, data_dir, now).filter("is_new")
    )


def ml_retraining_triggers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Check the last 30 days for retraining triggers: missed metric targets, feature drift or prediction drift."""
    lake, features_df = _create_lake_with_model(spark, data_dir, now)
    if not lake.models.in_service:
        return create_local_df(spark, [], monitoring.TRIGGERS)
    return training.monitor(lake, features_df, now)


def ml_retrain_and_promote(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Train a challenger on the last 30 days and promote it if it outperforms the champion trained on older commits."""
    lake, features_df = _create_lake_with_model(spark, data_dir, now)
    if not lake.models.in_service:
        return create_local_df(spark, [], training.COMPARISON_SCHEMA)
    return training.retrain(lake, features_df, now)


def ml_canary_comparison(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Route 10% of the last day's commits to a challenger model and compare it with the champion.

    The challenger is trained on the 30 days before the canary period, and the champion on older commits.
    """
    lake = create_lake_over_commits(spark, data_dir)
    schema = StructType.fromDDL(_CANARY_SCHEMA)
    features_df = modelling.build_features(lake.warehouse)
    canary_start = now - rollout.CANARY_PERIOD
    train_start = canary_start - rollout.TRAINING_WINDOW
    champion = training.deploy(
        lake, features_df.filter(rollout.loaded_between(None, train_start))
    )
    challenger = champion and training.fit_version(
        lake, features_df.filter(rollout.loaded_between(train_start, canary_start))
    )
    if not challenger:
        return create_local_df(spark, [], schema)
    # The metrics have one row per model, so they are small enough to broadcast.
    metrics = F.broadcast(
        rollout.run_canary(lake, features_df, challenger, canary_start, end=None)
    )
    return (
        lake.warehouse.read(rollout.CANARY_PREDICTIONS_TABLE)
        .join(metrics, "model")
        .select(*schema.names)
    )


def ml_gated_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a release cycle at the end of each load month: validate, retrain, compare, stage, canary and promote."""
    lake = create_lake_over_commits(spark, data_dir)
    features_df, author_stats = training.build_features_and_author_stats(lake)
    cutoffs = sorted(
        features_df.selectExpr("last_day(date(loaded_at)) + 1").distinct().collect()
    )
    cycles = rollout.release_cycles(
        lake,
        features_df,
        author_stats,
        [datetime.combine(cutoff, time(), UTC) for (cutoff,) in cutoffs],
    )
    last_promoted_month = F.max(
        F.when(F.col("outcome") == "promoted", F.col("month"))
    ).over(Window.orderBy("month"))
    cycles_df = create_local_df(spark, map(astuple, cycles), rollout.CYCLE_SCHEMA).drop(
        "challenger_version", "serving_version"
    )
    return cycles_df.withColumn("in_service", last_promoted_month)


def ml_live_run_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs visible to a reader before, during and after training in a lake with existing runs."""
    lake = create_lake_over_commits(spark, data_dir)
    status_counts = []

    def capture_status_counts(phase: str) -> None:
        counts = reports.build_report(lake, "run-statuses", AS_OF)
        status_counts.append(
            materialize(counts.select(F.lit(phase).alias("moment"), "*"))
        )

    tracking.import_runs(lake.warehouse, data_dir)
    capture_status_counts("before")
    features_df, author_stats = training.build_features_and_author_stats(lake)
    if (
        training.train(
            lake,
            features_df,
            authors=author_stats,
            on_start=lambda _: capture_status_counts("during"),
        )
        is None
    ):
        capture_status_counts("during")
    capture_status_counts("after")
    return reduce(DataFrame.union, status_counts)


def _build_train_test_split(
    spark: SparkSession, data_dir: str, *keep: str
) -> TrainTestSplit:
    return stratified_split(build_feature_matrix(features(spark, data_dir), *keep))


def _create_lake_with_model(
    spark: SparkSession, data_dir: str, now: datetime
) -> tuple[Lake, DataFrame]:
    """Return a scratch lake and its feature table, after deploying a model trained without the recent commits."""
    lake = create_lake_over_commits(spark, data_dir)
    features_df = modelling.build_features(lake.warehouse)
    training.deploy(lake, features_df.filter(~training.is_recent(now)))
    return lake, features_df
